-- Each tick's broker time truncated to 900-second buckets from the epoch.
SELECT pair_id, recv_ts, tick_no, broker_ts - to_microseconds(epoch_us(broker_ts) % (900 * 1000000::BIGINT)) AS bucket_start
FROM ticks
