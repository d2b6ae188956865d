-- Distinct quotes that cannot become ticks, with the first failing check: zone, then price, then volume.
WITH raw AS (SELECT DISTINCT ON (seq) * FROM raw_quotes ORDER BY seq),
r AS (
  SELECT seq, broker_name, symbol,
    CASE
      WHEN broker_tz IS NULL OR machine_tz IS NULL
           OR broker_tz NOT IN (SELECT name FROM pg_timezone_names())
           OR machine_tz NOT IN (SELECT name FROM pg_timezone_names()) THEN 'zone'
      WHEN NOT isfinite(bid) OR abs(bid) >= 9999999999.999995
           OR NOT isfinite(ask) OR abs(ask) >= 9999999999.999995
           OR (last IS NOT NULL AND (NOT isfinite(last) OR abs(last) >= 9999999999.999995)) THEN 'price'
      WHEN abs(volume) > 999999999999999 THEN 'volume'
    END AS reason
  FROM raw)
SELECT * FROM r WHERE reason IS NOT NULL
