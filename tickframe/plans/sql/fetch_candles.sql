-- Stored 900-second bid candles of broker 2's EURUSD-linked pairs between two Berlin wall times.
SELECT tf.pair_id, c.timeframe_id, c.bucket_start, c.open_bid AS open, c.high_bid AS high,
       c.low_bid AS low, c.close_bid AS close, c.tick_volume AS volume
FROM candles c JOIN timeframes tf ON tf.timeframe_id = c.timeframe_id JOIN pairs p ON p.pair_id = tf.pair_id
WHERE tf.seconds = 900 AND p.broker_id = 2
  AND tf.pair_id IN (SELECT l.pair_id FROM pair_aliases l JOIN aliases a ON a.alias_id = l.alias_id WHERE a.alias = 'EURUSD')
  AND c.bucket_start BETWEEN timezone('Europe/Berlin', TIMESTAMP '2025-12-01 00:00:00')
                         AND timezone('Europe/Berlin', TIMESTAMP '2026-03-03 00:00:00')
ORDER BY c.bucket_start
