-- Bid candles of pair 2 on 300-second buckets of receive time.
SELECT pair_id, recv_ts - to_microseconds(epoch_us(recv_ts) % (300 * 1000000::BIGINT)) AS bucket_start,
       first(bid ORDER BY recv_ts, tick_no) AS open, max(bid) AS high, min(bid) AS low,
       last(bid ORDER BY recv_ts, tick_no) AS close, count(*) AS tick_count, max(recv_ts) AS last_tick_ts
FROM ticks WHERE pair_id = 2
GROUP BY pair_id, bucket_start
