-- Trades joined by chains of scale links; every ticket's position is the smallest ticket that it reaches.
WITH RECURSIVE d AS (SELECT DISTINCT * FROM trade_rows),
k AS (SELECT d.*, t.trade_type AS known FROM d LEFT JOIN trade_types t ON t.trade_type = d.trade_type),
acc AS (SELECT * FROM k
        WHERE trade_type IS NOT NULL AND known IS NOT NULL AND lot_size IS NOT NULL
          AND round(lot_size, 4) >= 0 AND round(lot_size, 4) <= 9.9999),
pick AS (SELECT * FROM acc
         QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY close_time IS NULL, close_time DESC,
                                    open_price DESC NULLS LAST, open_time DESC NULLS LAST, lot_size DESC NULLS LAST) = 1),
trades AS (SELECT ticket_id, trade_type, coalesce(open_time, TIMESTAMP '2026-04-13 00:00:00') AS open_time, expiration_time,
       CAST(round(lot_size, 4) AS DECIMAL(5,4)) AS lot_size, close_time,
       CAST(coalesce(round(open_price, 5), 0) AS DECIMAL(19,5)) AS open_price,
       CAST(coalesce(round(close_price, 5), 0) AS DECIMAL(19,5)) AS close_price,
       CAST(coalesce(round(sl_price, 5), 0) AS DECIMAL(19,5)) AS sl_price,
       CAST(coalesce(round(tp_price, 5), 0) AS DECIMAL(19,5)) AS tp_price
FROM pick),
links AS (SELECT DISTINCT lower(trim(kind)) AS kind, orig_ticket_id, linked_ticket_id FROM scale_links
          WHERE lower(trim(kind)) IN ('in', 'out') AND orig_ticket_id IN (SELECT ticket_id FROM trades)),
edges AS (SELECT orig_ticket_id AS a, linked_ticket_id AS b FROM links UNION SELECT linked_ticket_id, orig_ticket_id FROM links),
reach AS (SELECT a AS id, a AS other FROM edges UNION SELECT r.id, e.b FROM reach r JOIN edges e ON e.a = r.other),
heads AS (SELECT id, min(other) AS head FROM reach GROUP BY id)
SELECT min(ticket_id) AS position_id, count(*) AS tickets, CAST(sum(lot_size) AS DECIMAL(15,4)) AS lots, min(open_time) AS opened,
       CASE WHEN count(close_time) = count(*) THEN max(close_time) END AS closed
FROM trades LEFT JOIN heads ON id = ticket_id GROUP BY coalesce(head, ticket_id)
