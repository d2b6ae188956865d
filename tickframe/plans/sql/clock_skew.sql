-- EURUSD ticks at live accounts with clock hours and the millisecond gap within the hour.
SELECT substring(b.broker_name, 1, 4) AS broker_short, b.is_demo, t.pair_id, t.recv_ts, t.tick_no,
       CAST(hour(t.recv_ts) AS INTEGER) AS recv_hour, CAST(hour(t.broker_ts) AS INTEGER) AS broker_hour, t.broker_ts,
       (epoch_us(t.recv_ts) // 1000) % 3600000 - (epoch_us(t.broker_ts) // 1000) % 3600000 AS gap_ms,
       epoch_us(t.recv_ts) // 1000 - epoch_us(t.broker_ts) // 1000 AS true_gap_ms,
       t.broker_ts + to_milliseconds((epoch_us(t.recv_ts) // 1000) % 3600000 - (epoch_us(t.broker_ts) // 1000) % 3600000) AS synthetic_ts,
       t.is_bad, t.bid, t.ask
FROM ticks t JOIN pairs p ON p.pair_id = t.pair_id JOIN brokers b ON b.broker_id = p.broker_id
WHERE p.symbol = 'EURUSD' AND b.is_demo = false
ORDER BY t.recv_ts, broker_short
