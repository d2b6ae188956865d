-- Seq of every quote that differs from the previous raw quote of its feed.
WITH raw AS (SELECT DISTINCT ON (seq) * FROM raw_quotes ORDER BY seq),
lagged AS (
  SELECT *, lag(broker_epoch) OVER f AS p_e, lag(bid) OVER f AS p_b, lag(ask) OVER f AS p_a,
         lag(last) OVER f AS p_l, lag(volume) OVER f AS p_v, row_number() OVER f AS rn
  FROM raw WINDOW f AS (PARTITION BY broker_name, broker_tz, is_demo, symbol ORDER BY seq)),
kept AS (
  SELECT * FROM lagged
  WHERE rn = 1 OR NOT (broker_epoch IS NOT DISTINCT FROM p_e AND bid IS NOT DISTINCT FROM p_b
        AND ask IS NOT DISTINCT FROM p_a AND last IS NOT DISTINCT FROM p_l AND volume IS NOT DISTINCT FROM p_v))
SELECT seq FROM kept
