-- Broker id, a tab and the double-quoted name, one line per broker.
SELECT broker_id, CAST(broker_id AS VARCHAR) || chr(9) || '"' || broker_name || '"' AS line FROM brokers
