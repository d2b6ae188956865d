-- Brokers and their pairs without the template broker.
SELECT b.broker_id, b.broker_name, b.broker_tz, b.is_demo, p.pair_id, p.symbol, p.point, p.digits
FROM brokers b JOIN pairs p ON p.broker_id = b.broker_id
WHERE b.broker_id <> 1 AND b.broker_name <> 'Dummybroker'
