-- Both clocks of every distinct quote with IANA zones, as UTC instants; a repeated wall time takes the earlier instant.
WITH raw AS (SELECT DISTINCT ON (seq) * FROM raw_quotes ORDER BY seq),
ok AS (SELECT * FROM raw
       WHERE broker_tz IN (SELECT name FROM pg_timezone_names()) AND machine_tz IN (SELECT name FROM pg_timezone_names())),
w AS (SELECT seq, broker_tz, machine_tz, make_timestamp(broker_epoch * 1000000) AS bw,
             date_trunc('millisecond', recv_local) AS rw FROM ok),
c AS (SELECT *, timezone(broker_tz, bw) AS b1, timezone(machine_tz, rw) AS r1 FROM w)
SELECT seq,
       CASE WHEN timezone(broker_tz, b1 - INTERVAL 1 HOUR) = bw THEN b1 - INTERVAL 1 HOUR ELSE b1 END AS broker_ts,
       CASE WHEN timezone(machine_tz, r1 - INTERVAL 1 HOUR) = rw THEN r1 - INTERVAL 1 HOUR ELSE r1 END AS recv_ts
FROM c
