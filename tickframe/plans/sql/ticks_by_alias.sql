-- Ticks of every pair linked to an alias named EURUSD, one row per link.
SELECT substring(b.broker_name, 1, 5) AS broker_short, b.is_demo, p.symbol, a.alias_id, a.alias, t.pair_id, t.recv_ts, t.tick_no, t.broker_ts, t.is_bad, t.bid, t.ask, t.last, t.volume
FROM ticks t JOIN pairs p ON p.pair_id = t.pair_id JOIN brokers b ON b.broker_id = p.broker_id
JOIN pair_aliases l ON l.pair_id = t.pair_id JOIN aliases a ON a.alias_id = l.alias_id
WHERE a.alias = 'EURUSD'
ORDER BY t.recv_ts, t.broker_ts, broker_short
