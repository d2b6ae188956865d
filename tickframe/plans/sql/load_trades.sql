-- One accepted row per ticket (closed first, latest close, largest open price), typed with defaults; now is 2026-04-14.
WITH d AS (SELECT DISTINCT * FROM trade_rows),
k AS (SELECT d.*, t.trade_type AS known FROM d LEFT JOIN trade_types t ON t.trade_type = d.trade_type),
acc AS (SELECT * FROM k
        WHERE trade_type IS NOT NULL AND known IS NOT NULL AND lot_size IS NOT NULL
          AND round(lot_size, 4) >= 0 AND round(lot_size, 4) <= 9.9999),
pick AS (SELECT * FROM acc
         QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY close_time IS NULL, close_time DESC,
                                    open_price DESC NULLS LAST, open_time DESC NULLS LAST, lot_size DESC NULLS LAST) = 1)
SELECT ticket_id, trade_type, coalesce(open_time, TIMESTAMP '2026-04-14 00:00:00') AS open_time, expiration_time,
       CAST(round(lot_size, 4) AS DECIMAL(5,4)) AS lot_size, close_time,
       CAST(coalesce(round(open_price, 5), 0) AS DECIMAL(19,5)) AS open_price,
       CAST(coalesce(round(close_price, 5), 0) AS DECIMAL(19,5)) AS close_price,
       CAST(coalesce(round(sl_price, 5), 0) AS DECIMAL(19,5)) AS sl_price,
       CAST(coalesce(round(tp_price, 5), 0) AS DECIMAL(19,5)) AS tp_price
FROM pick
