-- Consecutive ticks of a pair (by receive time, then number) more than an hour apart.
WITH w AS (SELECT pair_id, recv_ts, lag(recv_ts) OVER (PARTITION BY pair_id ORDER BY recv_ts, tick_no) AS prev
           FROM ticks)
SELECT pair_id, prev AS gap_start, recv_ts AS gap_end,
       (epoch_us(recv_ts) // 1000 - epoch_us(prev) // 1000) / 1000.0 AS gap_seconds
FROM w WHERE prev IS NOT NULL AND epoch_us(recv_ts) // 1000 - epoch_us(prev) // 1000 > 3600000
