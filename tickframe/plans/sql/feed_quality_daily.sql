-- Per pair and broker date: ticks, bad ticks, ties and delays.
SELECT t.pair_id, CAST(t.broker_ts AS DATE) AS broker_date, count(*) AS tick_count,
       count(*) FILTER (WHERE t.is_bad) AS bad_count, count(*) FILTER (WHERE t.tick_no > 0) AS tie_count,
       avg((epoch_us(t.recv_ts) // 1000 - epoch_us(t.broker_ts) // 1000)) AS avg_delay_ms, max((epoch_us(t.recv_ts) // 1000 - epoch_us(t.broker_ts) // 1000)) AS max_delay_ms
FROM ticks t GROUP BY t.pair_id, broker_date
