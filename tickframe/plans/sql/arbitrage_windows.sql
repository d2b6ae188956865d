WITH feeds AS (
  SELECT DISTINCT a.alias, p.pair_id, p.broker_id
  FROM pair_aliases l JOIN aliases a USING (alias_id) JOIN pairs p ON p.pair_id = l.pair_id),
latest AS (
  SELECT pair_id, recv_ts, arg_max(bid, tick_no) AS bid, arg_max(ask, tick_no) AS ask FROM ticks GROUP BY ALL),
quotes AS (
  SELECT pair_id, bid, ask, recv_ts AS s,
         least(recv_ts + INTERVAL 600 SECOND, coalesce(lead(recv_ts) OVER (PARTITION BY pair_id ORDER BY recv_ts), recv_ts + INTERVAL 600 SECOND)) AS e
  FROM latest),
shared AS (
  SELECT f.alias, b.pair_id AS buy_pair_id, g.pair_id AS sell_pair_id,
         greatest(b.s, c.s) AS s, least(b.e, c.e) AS e, c.bid - b.ask AS gap
  FROM feeds f JOIN feeds g ON f.alias = g.alias AND f.broker_id <> g.broker_id
  JOIN quotes b ON b.pair_id = f.pair_id JOIN quotes c ON c.pair_id = g.pair_id AND c.s < b.e AND b.s < c.e
  WHERE c.bid > b.ask AND b.bid > 0 AND b.ask > 0 AND c.bid > 0 AND c.ask > 0),
marked AS (
  SELECT *, CASE WHEN lag(e) OVER w = s THEN 0 ELSE 1 END AS new
  FROM shared WINDOW w AS (PARTITION BY alias, buy_pair_id, sell_pair_id ORDER BY s)),
islands AS (
  SELECT *, sum(new) OVER (PARTITION BY alias, buy_pair_id, sell_pair_id ORDER BY s) AS n FROM marked)
SELECT alias, buy_pair_id, sell_pair_id, min(s) AS start_ts, max(e) AS end_ts, max(gap) AS max_gap
FROM islands GROUP BY alias, buy_pair_id, sell_pair_id, n
