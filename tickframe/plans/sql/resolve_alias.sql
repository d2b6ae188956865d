-- Aliases of EURUSD at broker 2.
SELECT DISTINCT p.pair_id, a.alias_id, a.alias
FROM pairs p JOIN brokers b ON b.broker_id = p.broker_id
JOIN pair_aliases l ON l.pair_id = p.pair_id JOIN aliases a ON a.alias_id = l.alias_id
WHERE p.broker_id = 2 AND p.symbol = 'EURUSD'
