-- Rows removed per table when broker 2 is deleted with everything below it.
WITH gp AS (SELECT pair_id FROM pairs WHERE broker_id = 2),
gt AS (SELECT timeframe_id FROM timeframes WHERE pair_id IN (SELECT pair_id FROM gp))
SELECT 'brokers' AS table_name, (SELECT count(*) FROM brokers WHERE broker_id = 2) AS rows_deleted
UNION ALL SELECT 'pairs', (SELECT count(*) FROM gp)
UNION ALL SELECT 'aliases', 0
UNION ALL SELECT 'pair_aliases', (SELECT count(*) FROM pair_aliases WHERE pair_id IN (SELECT pair_id FROM gp))
UNION ALL SELECT 'ticks', (SELECT count(*) FROM ticks WHERE pair_id IN (SELECT pair_id FROM gp))
UNION ALL SELECT 'timeframes', (SELECT count(*) FROM gt)
UNION ALL SELECT 'candles', (SELECT count(*) FROM candles WHERE timeframe_id IN (SELECT timeframe_id FROM gt))
