-- Pairs 2 and 10 side by side on (receive time, ordinal within that time).
WITH l AS (SELECT recv_ts, CAST(row_number() OVER (PARTITION BY recv_ts ORDER BY tick_no) - 1 AS INTEGER) AS k, bid, ask
           FROM ticks WHERE pair_id = 2),
r AS (SELECT recv_ts, CAST(row_number() OVER (PARTITION BY recv_ts ORDER BY tick_no) - 1 AS INTEGER) AS k, bid, ask
      FROM ticks WHERE pair_id = 10)
SELECT coalesce(l.recv_ts, r.recv_ts) AS recv_ts, coalesce(l.k, r.k) AS k,
       l.bid AS left_bid, l.ask AS left_ask, r.bid AS right_bid, r.ask AS right_ask
FROM l FULL OUTER JOIN r ON l.recv_ts = r.recv_ts AND l.k = r.k
ORDER BY recv_ts, k
