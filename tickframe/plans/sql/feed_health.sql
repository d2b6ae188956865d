-- Per pair and alias link: broker details, last tick and ticks per minute.
WITH m AS (SELECT pair_id, minute(broker_ts) AS mi, count(*) AS n FROM ticks GROUP BY pair_id, mi),
r AS (SELECT pair_id, CAST(round(avg(n)) AS BIGINT) AS avg_ticks_per_minute FROM m GROUP BY pair_id),
lt AS (SELECT pair_id, max(broker_ts) AS last_tick FROM ticks GROUP BY pair_id)
SELECT a.alias, p.pair_id, b.broker_id, b.broker_name, b.is_demo, b.broker_tz, lt.last_tick, r.avg_ticks_per_minute
FROM pairs p
LEFT JOIN brokers b ON b.broker_id = p.broker_id
LEFT JOIN pair_aliases l ON l.pair_id = p.pair_id
LEFT JOIN aliases a ON a.alias_id = l.alias_id
LEFT JOIN lt ON lt.pair_id = p.pair_id
LEFT JOIN r ON r.pair_id = p.pair_id
ORDER BY a.alias NULLS LAST, b.broker_name NULLS LAST, b.is_demo NULLS LAST
