-- Row count per UTC broker date.
SELECT CAST(broker_ts AS DATE) AS broker_date, count(*) AS row_count FROM ticks GROUP BY broker_date
