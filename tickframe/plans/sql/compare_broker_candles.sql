-- Hourly bid candles of every EURUSD-linked pair, with each close against the bucket's mean close.
WITH chosen AS (
  SELECT DISTINCT l.pair_id FROM pair_aliases l JOIN aliases a ON a.alias_id = l.alias_id WHERE a.alias = 'EURUSD'),
c AS (
  SELECT t.pair_id, t.broker_ts - to_microseconds(epoch_us(t.broker_ts) % (3600 * 1000000::BIGINT)) AS bucket_start,
         first(bid ORDER BY recv_ts, tick_no) AS open, max(bid) AS high, min(bid) AS low,
         last(bid ORDER BY recv_ts, tick_no) AS close, count(*) AS tick_count
  FROM ticks t WHERE t.pair_id IN (SELECT pair_id FROM chosen)
  GROUP BY t.pair_id, bucket_start)
SELECT c.pair_id, p.broker_id, c.bucket_start, c.open, c.high, c.low, c.close, c.tick_count,
       CAST(c.close AS DOUBLE) - avg(CAST(c.close AS DOUBLE)) OVER (PARTITION BY c.bucket_start) AS close_gap
FROM c JOIN pairs p ON p.pair_id = c.pair_id
