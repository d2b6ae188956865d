-- Greatest broker time per pair.
SELECT pair_id, max(broker_ts) AS last_tick FROM ticks GROUP BY pair_id
