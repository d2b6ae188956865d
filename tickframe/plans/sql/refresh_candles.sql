-- Stored candles whose recomputed values differ, for buckets from the first tick on.
WITH b AS (
  SELECT tf.timeframe_id, tf.pair_id, tf.seconds, t.recv_ts, t.tick_no, t.bid, t.ask, t.volume,
         t.broker_ts - to_microseconds(epoch_us(t.broker_ts) % (tf.seconds * 1000000::BIGINT)) AS bucket_start
  FROM ticks t JOIN timeframes tf ON tf.pair_id = t.pair_id),
c AS (
SELECT timeframe_id, bucket_start,
       first(bid ORDER BY recv_ts, tick_no) AS open_bid, first(ask ORDER BY recv_ts, tick_no) AS open_ask,
       max(bid) AS high_bid, max(ask) AS high_ask, min(bid) AS low_bid, min(ask) AS low_ask,
       last(bid ORDER BY recv_ts, tick_no) AS close_bid, last(ask ORDER BY recv_ts, tick_no) AS close_ask,
       CAST(coalesce(sum(volume), 0) AS DECIMAL(15,0)) AS trade_volume,
       CAST(count(*) AS DECIMAL(15,0)) AS tick_volume
FROM b GROUP BY timeframe_id, bucket_start)
SELECT c.* FROM c JOIN candles s ON s.timeframe_id = c.timeframe_id AND s.bucket_start = c.bucket_start
WHERE c.bucket_start >= (SELECT min(broker_ts) FROM ticks)
  AND (s.open_bid, s.open_ask, s.high_bid, s.high_ask, s.low_bid, s.low_ask, s.close_bid, s.close_ask,
       s.trade_volume, s.tick_volume)
      IS DISTINCT FROM
      (c.open_bid, c.open_ask, c.high_bid, c.high_ask, c.low_bid, c.low_ask, c.close_bid, c.close_ask,
       c.trade_volume, c.tick_volume)
