-- Tick numbers that reset only when the receive millisecond passes every earlier one.
WITH raw AS (SELECT DISTINCT ON (seq) * FROM raw_quotes ORDER BY seq),
lagged AS (
  SELECT *, lag(broker_epoch) OVER f AS p_e, lag(bid) OVER f AS p_b, lag(ask) OVER f AS p_a,
         lag(last) OVER f AS p_l, lag(volume) OVER f AS p_v, row_number() OVER f AS rn
  FROM raw WINDOW f AS (PARTITION BY broker_name, broker_tz, is_demo, symbol ORDER BY seq)),
kept AS (
  SELECT * FROM lagged
  WHERE rn = 1 OR NOT (broker_epoch IS NOT DISTINCT FROM p_e AND bid IS NOT DISTINCT FROM p_b
        AND ask IS NOT DISTINCT FROM p_a AND last IS NOT DISTINCT FROM p_l AND volume IS NOT DISTINCT FROM p_v)),
m AS (SELECT seq, broker_name, broker_tz, is_demo, symbol, epoch_ms(date_trunc('millisecond', recv_local)) AS ms FROM kept),
r AS (SELECT *, CASE WHEN ms > coalesce(max(ms) OVER (PARTITION BY broker_name, broker_tz, is_demo, symbol ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -9223372036854775807) THEN 1 ELSE 0 END AS reset FROM m),
g AS (SELECT *, sum(reset) OVER (PARTITION BY broker_name, broker_tz, is_demo, symbol ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM r)
SELECT seq, CAST(row_number() OVER (PARTITION BY broker_name, broker_tz, is_demo, symbol, grp ORDER BY seq) - 1 AS INTEGER) AS tick_no FROM g
