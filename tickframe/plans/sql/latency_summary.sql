-- Receive minus broker time per broker, in milliseconds.
SELECT p.broker_id, min((epoch_us(t.recv_ts) // 1000 - epoch_us(t.broker_ts) // 1000)) AS min_delay_ms, avg((epoch_us(t.recv_ts) // 1000 - epoch_us(t.broker_ts) // 1000)) AS avg_delay_ms,
       max((epoch_us(t.recv_ts) // 1000 - epoch_us(t.broker_ts) // 1000)) AS max_delay_ms, count(*) AS tick_count
FROM ticks t JOIN pairs p ON p.pair_id = t.pair_id JOIN brokers b ON b.broker_id = p.broker_id
GROUP BY p.broker_id
