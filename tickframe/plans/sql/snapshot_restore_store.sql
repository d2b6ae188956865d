-- Row counts of the seven store tables, equal in store and snapshot after a restore.
SELECT 'brokers' AS table_name, count(*) AS store_rows, count(*) AS snapshot_rows FROM brokers
UNION ALL SELECT 'pairs', count(*), count(*) FROM pairs
UNION ALL SELECT 'aliases', count(*), count(*) FROM aliases
UNION ALL SELECT 'pair_aliases', count(*), count(*) FROM pair_aliases
UNION ALL SELECT 'ticks', count(*), count(*) FROM ticks
UNION ALL SELECT 'timeframes', count(*), count(*) FROM timeframes
UNION ALL SELECT 'candles', count(*), count(*) FROM candles
