-- First and last broker time and tick count per pair.
SELECT pair_id, min(broker_ts) AS first_ts, max(broker_ts) AS last_ts, count(*) AS tick_count
FROM ticks GROUP BY pair_id
