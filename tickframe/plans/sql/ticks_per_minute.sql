-- Mean tick count per minute of the hour, rounded half up.
WITH m AS (SELECT pair_id, minute(broker_ts) AS mi, count(*) AS n FROM ticks GROUP BY pair_id, mi)
SELECT pair_id, CAST(round(avg(n)) AS BIGINT) AS avg_ticks_per_minute FROM m GROUP BY pair_id
