-- Calendar-minute tick rate of each EURUSD-linked pair and its share of the busiest one.
WITH chosen AS (
  SELECT DISTINCT l.pair_id FROM pair_aliases l JOIN aliases a ON a.alias_id = l.alias_id WHERE a.alias = 'EURUSD'),
m AS (SELECT pair_id, date_trunc('minute', broker_ts) AS mi, count(*) AS n FROM ticks
      WHERE pair_id IN (SELECT pair_id FROM chosen) GROUP BY pair_id, mi),
r AS (SELECT pair_id, avg(n) AS ticks_per_minute FROM m GROUP BY pair_id)
SELECT r.pair_id, p.broker_id, b.broker_name, b.is_demo, r.ticks_per_minute,
       r.ticks_per_minute / max(r.ticks_per_minute) OVER () AS ratio
FROM r LEFT JOIN pairs p ON p.pair_id = r.pair_id LEFT JOIN brokers b ON b.broker_id = p.broker_id
