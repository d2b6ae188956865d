-- EURUSD ticks at every broker with a 5-character broker name.
SELECT substring(b.broker_name, 1, 5) AS broker_short, b.is_demo, p.symbol, t.pair_id, t.recv_ts, t.tick_no, t.broker_ts, t.is_bad, t.bid, t.ask, t.last, t.volume
FROM ticks t JOIN pairs p ON p.pair_id = t.pair_id JOIN brokers b ON b.broker_id = p.broker_id
WHERE p.symbol = 'EURUSD'
ORDER BY t.recv_ts, broker_short
