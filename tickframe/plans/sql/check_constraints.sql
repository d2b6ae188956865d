-- Duplicate keys, nulls in required columns, orphans and over-long strings across the store.
SELECT 'duplicate' AS kind, 'brokers' AS table_name, 'broker_id' AS column_name, coalesce(CAST(broker_id AS VARCHAR), 'null') AS key_value, count(*) AS count FROM brokers GROUP BY broker_id HAVING count(*) > 1
UNION ALL
SELECT 'null', 'brokers', 'broker_id', coalesce(CAST(broker_id AS VARCHAR), 'null'), count(*) FROM brokers WHERE broker_id IS NULL GROUP BY 4
UNION ALL
SELECT 'duplicate' AS kind, 'pairs' AS table_name, 'pair_id' AS column_name, coalesce(CAST(pair_id AS VARCHAR), 'null') AS key_value, count(*) AS count FROM pairs GROUP BY pair_id HAVING count(*) > 1
UNION ALL
SELECT 'null', 'pairs', 'broker_id', coalesce(CAST(pair_id AS VARCHAR), 'null'), count(*) FROM pairs WHERE broker_id IS NULL GROUP BY 4
UNION ALL
SELECT 'null', 'pairs', 'pair_id', coalesce(CAST(pair_id AS VARCHAR), 'null'), count(*) FROM pairs WHERE pair_id IS NULL GROUP BY 4
UNION ALL
SELECT 'duplicate' AS kind, 'aliases' AS table_name, 'alias_id' AS column_name, coalesce(CAST(alias_id AS VARCHAR), 'null') AS key_value, count(*) AS count FROM aliases GROUP BY alias_id HAVING count(*) > 1
UNION ALL
SELECT 'null', 'aliases', 'alias_id', coalesce(CAST(alias_id AS VARCHAR), 'null'), count(*) FROM aliases WHERE alias_id IS NULL GROUP BY 4
UNION ALL
SELECT 'duplicate' AS kind, 'pair_aliases' AS table_name, 'pair_id|alias_id' AS column_name, coalesce(CAST(pair_id AS VARCHAR), 'null') || '|' || coalesce(CAST(alias_id AS VARCHAR), 'null') AS key_value, count(*) AS count FROM pair_aliases GROUP BY pair_id, alias_id HAVING count(*) > 1
UNION ALL
SELECT 'null', 'pair_aliases', 'alias_id', coalesce(CAST(pair_id AS VARCHAR), 'null') || '|' || coalesce(CAST(alias_id AS VARCHAR), 'null'), count(*) FROM pair_aliases WHERE alias_id IS NULL GROUP BY 4
UNION ALL
SELECT 'null', 'pair_aliases', 'pair_id', coalesce(CAST(pair_id AS VARCHAR), 'null') || '|' || coalesce(CAST(alias_id AS VARCHAR), 'null'), count(*) FROM pair_aliases WHERE pair_id IS NULL GROUP BY 4
UNION ALL
SELECT 'duplicate' AS kind, 'ticks' AS table_name, 'pair_id|recv_ts|tick_no' AS column_name, coalesce(CAST(pair_id AS VARCHAR), 'null') || '|' || coalesce(regexp_replace(strftime(timezone('UTC', recv_ts), '%Y-%m-%d %H:%M:%S.%f'), '\.?0+$', ''), 'null') || '|' || coalesce(CAST(tick_no AS VARCHAR), 'null') AS key_value, count(*) AS count FROM ticks GROUP BY pair_id, recv_ts, tick_no HAVING count(*) > 1
UNION ALL
SELECT 'null', 'ticks', 'pair_id', coalesce(CAST(pair_id AS VARCHAR), 'null') || '|' || coalesce(regexp_replace(strftime(timezone('UTC', recv_ts), '%Y-%m-%d %H:%M:%S.%f'), '\.?0+$', ''), 'null') || '|' || coalesce(CAST(tick_no AS VARCHAR), 'null'), count(*) FROM ticks WHERE pair_id IS NULL GROUP BY 4
UNION ALL
SELECT 'null', 'ticks', 'recv_ts', coalesce(CAST(pair_id AS VARCHAR), 'null') || '|' || coalesce(regexp_replace(strftime(timezone('UTC', recv_ts), '%Y-%m-%d %H:%M:%S.%f'), '\.?0+$', ''), 'null') || '|' || coalesce(CAST(tick_no AS VARCHAR), 'null'), count(*) FROM ticks WHERE recv_ts IS NULL GROUP BY 4
UNION ALL
SELECT 'null', 'ticks', 'tick_no', coalesce(CAST(pair_id AS VARCHAR), 'null') || '|' || coalesce(regexp_replace(strftime(timezone('UTC', recv_ts), '%Y-%m-%d %H:%M:%S.%f'), '\.?0+$', ''), 'null') || '|' || coalesce(CAST(tick_no AS VARCHAR), 'null'), count(*) FROM ticks WHERE tick_no IS NULL GROUP BY 4
UNION ALL
SELECT 'duplicate' AS kind, 'timeframes' AS table_name, 'timeframe_id' AS column_name, coalesce(CAST(timeframe_id AS VARCHAR), 'null') AS key_value, count(*) AS count FROM timeframes GROUP BY timeframe_id HAVING count(*) > 1
UNION ALL
SELECT 'null', 'timeframes', 'pair_id', coalesce(CAST(timeframe_id AS VARCHAR), 'null'), count(*) FROM timeframes WHERE pair_id IS NULL GROUP BY 4
UNION ALL
SELECT 'null', 'timeframes', 'timeframe_id', coalesce(CAST(timeframe_id AS VARCHAR), 'null'), count(*) FROM timeframes WHERE timeframe_id IS NULL GROUP BY 4
UNION ALL
SELECT 'duplicate' AS kind, 'candles' AS table_name, 'timeframe_id|bucket_start' AS column_name, coalesce(CAST(timeframe_id AS VARCHAR), 'null') || '|' || coalesce(regexp_replace(strftime(timezone('UTC', bucket_start), '%Y-%m-%d %H:%M:%S.%f'), '\.?0+$', ''), 'null') AS key_value, count(*) AS count FROM candles GROUP BY timeframe_id, bucket_start HAVING count(*) > 1
UNION ALL
SELECT 'null', 'candles', 'bucket_start', coalesce(CAST(timeframe_id AS VARCHAR), 'null') || '|' || coalesce(regexp_replace(strftime(timezone('UTC', bucket_start), '%Y-%m-%d %H:%M:%S.%f'), '\.?0+$', ''), 'null'), count(*) FROM candles WHERE bucket_start IS NULL GROUP BY 4
UNION ALL
SELECT 'null', 'candles', 'timeframe_id', coalesce(CAST(timeframe_id AS VARCHAR), 'null') || '|' || coalesce(regexp_replace(strftime(timezone('UTC', bucket_start), '%Y-%m-%d %H:%M:%S.%f'), '\.?0+$', ''), 'null'), count(*) FROM candles WHERE timeframe_id IS NULL GROUP BY 4
UNION ALL
SELECT 'orphan', 'pairs', 'broker_id', CAST(broker_id AS VARCHAR), count(*) FROM pairs WHERE broker_id IS NOT NULL AND broker_id NOT IN (SELECT broker_id FROM brokers WHERE broker_id IS NOT NULL) GROUP BY 4
UNION ALL
SELECT 'orphan', 'pair_aliases', 'pair_id', CAST(pair_id AS VARCHAR), count(*) FROM pair_aliases WHERE pair_id IS NOT NULL AND pair_id NOT IN (SELECT pair_id FROM pairs WHERE pair_id IS NOT NULL) GROUP BY 4
UNION ALL
SELECT 'orphan', 'pair_aliases', 'alias_id', CAST(alias_id AS VARCHAR), count(*) FROM pair_aliases WHERE alias_id IS NOT NULL AND alias_id NOT IN (SELECT alias_id FROM aliases WHERE alias_id IS NOT NULL) GROUP BY 4
UNION ALL
SELECT 'orphan', 'ticks', 'pair_id', CAST(pair_id AS VARCHAR), count(*) FROM ticks WHERE pair_id IS NOT NULL AND pair_id NOT IN (SELECT pair_id FROM pairs WHERE pair_id IS NOT NULL) GROUP BY 4
UNION ALL
SELECT 'orphan', 'timeframes', 'pair_id', CAST(pair_id AS VARCHAR), count(*) FROM timeframes WHERE pair_id IS NOT NULL AND pair_id NOT IN (SELECT pair_id FROM pairs WHERE pair_id IS NOT NULL) GROUP BY 4
UNION ALL
SELECT 'orphan', 'candles', 'timeframe_id', CAST(timeframe_id AS VARCHAR), count(*) FROM candles WHERE timeframe_id IS NOT NULL AND timeframe_id NOT IN (SELECT timeframe_id FROM timeframes WHERE timeframe_id IS NOT NULL) GROUP BY 4
UNION ALL
SELECT 'length', 'brokers', 'broker_name', coalesce(CAST(broker_id AS VARCHAR), 'null'), count(*) FROM brokers WHERE length(broker_name) > 256 GROUP BY 4
UNION ALL
SELECT 'length', 'brokers', 'broker_tz', coalesce(CAST(broker_id AS VARCHAR), 'null'), count(*) FROM brokers WHERE length(broker_tz) > 256 GROUP BY 4
UNION ALL
SELECT 'length', 'pairs', 'symbol', coalesce(CAST(pair_id AS VARCHAR), 'null'), count(*) FROM pairs WHERE length(symbol) > 16 GROUP BY 4
UNION ALL
SELECT 'length', 'aliases', 'alias', coalesce(CAST(alias_id AS VARCHAR), 'null'), count(*) FROM aliases WHERE length(alias) > 128 GROUP BY 4
UNION ALL
SELECT 'length', 'timeframes', 'name', coalesce(CAST(timeframe_id AS VARCHAR), 'null'), count(*) FROM timeframes WHERE length(name) > 128 GROUP BY 4
