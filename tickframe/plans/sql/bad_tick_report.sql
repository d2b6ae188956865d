-- Each bad tick with the tick before it in its pair, by (recv_ts, tick_no).
WITH w AS (
  SELECT *, lag(recv_ts) OVER o AS prev_recv_ts, lag(broker_ts) OVER o AS prev_broker_ts,
         lag(bid) OVER o AS prev_bid, lag(ask) OVER o AS prev_ask
  FROM ticks WINDOW o AS (PARTITION BY pair_id ORDER BY recv_ts, tick_no))
SELECT pair_id, recv_ts, tick_no, broker_ts, bid, ask, prev_recv_ts, prev_broker_ts, prev_bid, prev_ask,
       epoch(prev_broker_ts)::BIGINT - epoch(broker_ts)::BIGINT AS back_s
FROM w WHERE is_bad
