-- Per pair, ticks before the 2026-02-13 cutoff that are deleted.
SELECT pair_id, count(*) AS rows_deleted FROM ticks
WHERE broker_ts < TIMESTAMPTZ '2026-02-13 00:00:00+00' GROUP BY pair_id
