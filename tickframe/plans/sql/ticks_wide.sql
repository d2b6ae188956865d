-- Ticks of DAX-linked pairs with broker, alias and their 900-second timeframe rows.
SELECT t.pair_id, t.recv_ts, t.tick_no, t.broker_ts, t.is_bad, t.bid, t.ask, t.last, t.volume, b.broker_id, b.broker_name, b.broker_tz, b.is_demo, p.symbol, p.point, p.digits,
       a.alias_id, a.alias, tf.timeframe_id, tf.seconds, tf.name AS timeframe_name
FROM ticks t JOIN pairs p ON p.pair_id = t.pair_id JOIN brokers b ON b.broker_id = p.broker_id
JOIN pair_aliases l ON l.pair_id = t.pair_id JOIN aliases a ON a.alias_id = l.alias_id
JOIN timeframes tf ON tf.pair_id = t.pair_id
WHERE a.alias = 'DAX' AND tf.seconds = 900
