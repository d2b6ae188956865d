-- Every tick once per timeframe row of its pair, with its bucket start.
SELECT tf.timeframe_id, t.broker_ts - to_microseconds(epoch_us(t.broker_ts) % (tf.seconds * 1000000::BIGINT)) AS bucket_start, t.pair_id, t.recv_ts, t.tick_no
FROM ticks t JOIN timeframes tf ON tf.pair_id = t.pair_id
