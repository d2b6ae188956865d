-- Prices rounded to five decimals and volumes to whole numbers per distinct quote; all null with ok false on failure.
WITH raw AS (SELECT DISTINCT ON (seq) * FROM raw_quotes ORDER BY seq),
c AS (SELECT *,
        isfinite(bid) AND abs(bid) < 9999999999.999995 AND isfinite(ask) AND abs(ask) < 9999999999.999995
        AND (last IS NULL OR (isfinite(last) AND abs(last) < 9999999999.999995))
        AND abs(volume) <= 999999999999999 AS ok
      FROM raw)
SELECT seq,
       CASE WHEN ok THEN CAST(bid AS DECIMAL(15,5)) END AS bid,
       CASE WHEN ok THEN CAST(ask AS DECIMAL(15,5)) END AS ask,
       CASE WHEN ok THEN CAST(last AS DECIMAL(15,5)) END AS last,
       CASE WHEN ok THEN CAST(volume AS DECIMAL(15,0)) END AS volume,
       ok
FROM c
