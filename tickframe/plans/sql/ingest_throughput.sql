-- Quotes, brokers and feeds per hour of receive time, over distinct quotes with IANA zones.
WITH raw AS (SELECT DISTINCT ON (seq) * FROM raw_quotes ORDER BY seq),
ok AS (SELECT * FROM raw
       WHERE broker_tz IN (SELECT name FROM pg_timezone_names()) AND machine_tz IN (SELECT name FROM pg_timezone_names())),
w AS (SELECT *, date_trunc('millisecond', recv_local) AS rw FROM ok),
c AS (SELECT *, timezone(machine_tz, rw) AS r1 FROM w),
t AS (SELECT *, CASE WHEN timezone(machine_tz, r1 - INTERVAL 1 HOUR) = rw THEN r1 - INTERVAL 1 HOUR ELSE r1 END AS recv_ts FROM c)
SELECT recv_ts - to_microseconds(epoch_us(recv_ts) % (3600 * 1000000::BIGINT)) AS interval_start,
       count(*) AS quotes,
       count(DISTINCT broker_name || chr(1) || broker_tz || chr(1) || CAST(is_demo AS VARCHAR)) AS brokers,
       count(DISTINCT broker_name || chr(1) || broker_tz || chr(1) || CAST(is_demo AS VARCHAR) || chr(1) || symbol) AS feeds
FROM t GROUP BY interval_start
