-- For each tick of pair 2, pair 10's latest tick at most 5 minutes older (alias 8).
WITH base AS (SELECT recv_ts, tick_no, bid FROM ticks WHERE pair_id = 2
              AND pair_id IN (SELECT pair_id FROM pair_aliases WHERE alias_id = 8)),
other AS (SELECT recv_ts, tick_no, bid FROM ticks WHERE pair_id = 10
          AND pair_id IN (SELECT pair_id FROM pair_aliases WHERE alias_id = 8)),
m AS (
  SELECT b.recv_ts, b.tick_no, b.bid, o.recv_ts AS other_recv_ts, o.tick_no AS other_tick_no, o.bid AS other_bid
  FROM base b LEFT JOIN other o
    ON o.recv_ts <= b.recv_ts AND o.recv_ts >= b.recv_ts - INTERVAL 5 MINUTE
  QUALIFY row_number() OVER (PARTITION BY b.recv_ts, b.tick_no ORDER BY o.recv_ts DESC NULLS LAST, o.tick_no DESC) = 1)
SELECT recv_ts, tick_no, bid, other_recv_ts, other_tick_no, other_bid,
       epoch_us(recv_ts) // 1000 - epoch_us(other_recv_ts) // 1000 AS age_ms,
       CAST(other_bid - bid AS DECIMAL(16,5)) AS bid_gap
FROM m
