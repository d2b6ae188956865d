-- Per pair, ticks before the 2026-02-13 cutoff that are exported.
SELECT p.broker_id, t.pair_id, p.symbol, count(*) AS row_count
FROM ticks t JOIN pairs p ON p.pair_id = t.pair_id
WHERE t.broker_ts < TIMESTAMPTZ '2026-02-13 00:00:00+00'
GROUP BY p.broker_id, t.pair_id, p.symbol
