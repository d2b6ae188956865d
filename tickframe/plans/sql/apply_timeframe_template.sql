-- Template lengths copied to every pair lacking them, ids after the largest.
WITH tpl AS (SELECT seconds, arg_min(name, timeframe_id) AS name FROM timeframes WHERE pair_id = 1 GROUP BY seconds),
cand AS (SELECT p.pair_id, tpl.seconds, tpl.name FROM pairs p, tpl
         WHERE NOT EXISTS (SELECT 1 FROM timeframes tf WHERE tf.pair_id = p.pair_id AND tf.seconds = tpl.seconds))
SELECT CAST((SELECT max(timeframe_id) FROM timeframes) + row_number() OVER (ORDER BY pair_id, seconds) AS INTEGER)
         AS timeframe_id, pair_id, seconds, name
FROM cand
