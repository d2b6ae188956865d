-- Per pair with ticks before 2026-02-13 (now 2026-02-20 minus 7 days): count, first time, archive name.
WITH old AS (SELECT pair_id, count(*) AS row_count, min(broker_ts) AS from_ts FROM ticks
             WHERE broker_ts < TIMESTAMPTZ '2026-02-13 00:00:00+00' GROUP BY pair_id)
SELECT p.broker_id, old.pair_id, p.symbol, old.row_count, old.from_ts,
       TIMESTAMPTZ '2026-02-13 00:00:00+00' AS cutoff,
       'TICKDATA-from-' || strftime(timezone('UTC', old.from_ts), '%Y-%m-%d %H:%M:%S')
         || '-until-2026-02-13 00:00:00-2026-02-20_0000.csv' AS archive_name
FROM old JOIN pairs p ON p.pair_id = old.pair_id
