-- Rows whose id changes when pairs 2 and 3 become 1002 and 1003.
SELECT 'brokers' AS table_name, 0::BIGINT AS rows_changed
UNION ALL SELECT 'pairs', (SELECT count(*) FROM pairs WHERE pair_id IN (2, 3))
UNION ALL SELECT 'aliases', 0
UNION ALL SELECT 'pair_aliases', (SELECT count(*) FROM pair_aliases WHERE pair_id IN (2, 3))
UNION ALL SELECT 'ticks', (SELECT count(*) FROM ticks WHERE pair_id IN (2, 3))
UNION ALL SELECT 'timeframes', (SELECT count(*) FROM timeframes WHERE pair_id IN (2, 3))
UNION ALL SELECT 'candles', 0
