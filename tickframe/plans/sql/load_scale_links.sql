-- Scale-in and scale-out links (kind trimmed, lower case) whose original ticket is an accepted trade.
WITH d AS (SELECT DISTINCT * FROM trade_rows),
acc AS (SELECT d.ticket_id FROM d JOIN trade_types t ON t.trade_type = d.trade_type
        WHERE d.lot_size IS NOT NULL AND round(d.lot_size, 4) >= 0 AND round(d.lot_size, 4) <= 9.9999)
SELECT DISTINCT lower(trim(kind)) AS kind, orig_ticket_id, linked_ticket_id
FROM scale_links
WHERE lower(trim(kind)) IN ('in', 'out') AND orig_ticket_id IN (SELECT ticket_id FROM acc)
