-- Each distinct quote with its catalog pair id (exact feed match), zone and receive millisecond.
WITH raw AS (SELECT DISTINCT ON (seq) * FROM raw_quotes ORDER BY seq),
feeds AS (SELECT b.broker_name, b.broker_tz, b.is_demo, p.symbol, min(p.pair_id) AS pair_id
          FROM pairs p JOIN brokers b ON b.broker_id = p.broker_id GROUP BY ALL)
SELECT r.seq, f.pair_id, r.broker_tz, date_trunc('millisecond', r.recv_local) AS recv_ms
FROM raw r LEFT JOIN feeds f ON f.broker_name = r.broker_name AND f.broker_tz = r.broker_tz
  AND f.is_demo = r.is_demo AND f.symbol = r.symbol
