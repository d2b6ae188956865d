-- Per broker and UTC date: the most frequent offset of its clock, to a quarter of an hour, beside its zone's offset.
WITH raw AS (SELECT DISTINCT ON (seq) * FROM raw_quotes ORDER BY seq),
w AS (SELECT *, date_trunc('millisecond', recv_local) AS rw FROM raw
      WHERE machine_tz IN (SELECT name FROM pg_timezone_names())),
c AS (SELECT *, timezone(machine_tz, rw) AS r1 FROM w),
q AS (SELECT *, CASE WHEN timezone(machine_tz, r1 - INTERVAL 1 HOUR) = rw THEN r1 - INTERVAL 1 HOUR ELSE r1 END AS recv_ts FROM c),
o AS (SELECT broker_name, broker_tz, is_demo, CAST(timezone('UTC', recv_ts) AS DATE) AS quote_date,
             CAST(15 * floor((broker_epoch * 1000 - epoch_ms(recv_ts)) / 900000.0 + 0.5) AS INTEGER) AS seen FROM q),
n AS (SELECT *, count(*) AS n FROM o GROUP BY ALL),
b AS (SELECT broker_name, broker_tz, is_demo, quote_date, CAST(sum(n) AS BIGINT) AS quotes,
             first(seen ORDER BY n DESC, seen) AS seen_offset,
             timezone('UTC', quote_date + INTERVAL 12 HOUR) AS noon FROM n GROUP BY ALL),
z AS (SELECT *, CASE WHEN broker_tz IN (SELECT name FROM pg_timezone_names())
                     THEN CAST(date_diff('minute', quote_date + INTERVAL 12 HOUR, timezone(broker_tz, noon)) AS INTEGER) END AS zone_offset
      FROM b)
SELECT broker_name, broker_tz, is_demo, quote_date, quotes, seen_offset, zone_offset,
       coalesce(seen_offset = zone_offset, false) AS fits
FROM z
