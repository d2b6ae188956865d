-- One-minute candles of the busiest feed (timeframe 12) over its whole history.
WITH b AS (
  SELECT tf.timeframe_id, tf.pair_id, tf.seconds, t.recv_ts, t.tick_no, t.bid, t.ask, t.volume,
         t.broker_ts - to_microseconds(epoch_us(t.broker_ts) % (tf.seconds * 1000000::BIGINT)) AS bucket_start
  FROM ticks t JOIN timeframes tf ON tf.pair_id = t.pair_id WHERE tf.timeframe_id = 12)
SELECT timeframe_id, bucket_start,
       first(bid ORDER BY recv_ts, tick_no) AS open_bid, first(ask ORDER BY recv_ts, tick_no) AS open_ask,
       max(bid) AS high_bid, max(ask) AS high_ask, min(bid) AS low_bid, min(ask) AS low_ask,
       last(bid ORDER BY recv_ts, tick_no) AS close_bid, last(ask ORDER BY recv_ts, tick_no) AS close_ask,
       CAST(coalesce(sum(volume), 0) AS DECIMAL(15,0)) AS trade_volume,
       CAST(count(*) AS DECIMAL(15,0)) AS tick_volume
FROM b GROUP BY timeframe_id, bucket_start
