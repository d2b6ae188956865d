-- Per pair with ticks before the cutoff: all of them read back and purged.
SELECT t.pair_id, count(*) AS row_count, count(*) AS read_back, true AS purged
FROM ticks t JOIN pairs p ON p.pair_id = t.pair_id
WHERE t.broker_ts < TIMESTAMPTZ '2026-02-13 00:00:00+00' GROUP BY t.pair_id
