-- Distinct buckets per timeframe row holding at least one tick (whole history).
SELECT DISTINCT tf.timeframe_id, tf.pair_id, t.broker_ts - to_microseconds(epoch_us(t.broker_ts) % (tf.seconds * 1000000::BIGINT)) AS bucket_start,
       t.broker_ts - to_microseconds(epoch_us(t.broker_ts) % (tf.seconds * 1000000::BIGINT)) + to_seconds(tf.seconds::BIGINT) AS bucket_end
FROM ticks t JOIN timeframes tf ON tf.pair_id = t.pair_id
