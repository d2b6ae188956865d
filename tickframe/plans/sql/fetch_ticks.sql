-- Bid and ask of broker 2's EURUSD-linked pairs between two Berlin wall times, inclusive.
SELECT t.pair_id, t.recv_ts, t.tick_no, t.bid, t.ask
FROM ticks t JOIN pairs p ON p.pair_id = t.pair_id
WHERE p.broker_id = 2
  AND t.pair_id IN (SELECT l.pair_id FROM pair_aliases l JOIN aliases a ON a.alias_id = l.alias_id WHERE a.alias = 'EURUSD')
  AND t.recv_ts BETWEEN timezone('Europe/Berlin', TIMESTAMP '2026-02-01 00:00:00')
                    AND timezone('Europe/Berlin', TIMESTAMP '2026-03-03 00:00:00')
ORDER BY t.recv_ts, t.tick_no
