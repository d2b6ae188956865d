WITH feeds AS (
  SELECT DISTINCT a.alias, p.pair_id, p.broker_id
  FROM pair_aliases l JOIN aliases a USING (alias_id) JOIN pairs p ON p.pair_id = l.pair_id),
prices AS (
  SELECT pair_id, epoch_ms(recv_ts) AS t, (arg_max(bid, tick_no) * 100000)::HUGEINT AS price FROM ticks WHERE bid > 0 GROUP BY ALL),
moves AS (
  SELECT pair_id, t AS s, lead(t) OVER w AS e, lead(price) OVER w - price AS change
  FROM prices WINDOW w AS (PARTITION BY pair_id ORDER BY t) QUALIFY e IS NOT NULL),
squares AS (SELECT pair_id, sum(change * change) AS total FROM moves GROUP BY pair_id),
compared AS (
  SELECT f.alias, f.pair_id, g.pair_id AS other_pair_id, x.total::DOUBLE * y.total::DOUBLE AS scale
  FROM feeds f JOIN feeds g ON f.alias = g.alias AND f.broker_id <> g.broker_id AND f.pair_id < g.pair_id
  JOIN squares x ON x.pair_id = f.pair_id JOIN squares y ON y.pair_id = g.pair_id),
lags AS (SELECT unnest(range(-2000, 2001, 100)) AS lag_ms),
-- Moves without a change add nothing.
sums AS (
  SELECT c.alias, c.pair_id, c.other_pair_id, lag_ms, sum(a.change * b.change) AS total
  FROM compared c CROSS JOIN lags JOIN moves a ON a.pair_id = c.pair_id
  JOIN moves b ON b.pair_id = c.other_pair_id AND b.s < a.e + lag_ms AND b.e > a.s + lag_ms
  WHERE a.change <> 0 AND b.change <> 0 GROUP BY ALL),
ranked AS (
  SELECT c.*, l.lag_ms, coalesce(s.total, 0) AS total
  FROM compared c CROSS JOIN lags l LEFT JOIN sums s USING (alias, pair_id, other_pair_id, lag_ms)
  QUALIFY row_number() OVER (PARTITION BY c.alias, c.pair_id, c.other_pair_id ORDER BY coalesce(s.total, 0) DESC, abs(l.lag_ms), l.lag_ms DESC) = 1)
SELECT alias, pair_id, other_pair_id, lag_ms::INT AS lag_ms, CASE WHEN scale > 0 THEN total::DOUBLE / sqrt(scale) END AS correlation
FROM ranked
