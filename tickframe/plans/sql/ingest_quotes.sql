-- Ticks written by one ingest of every raw quote: zone-valid quotes, repeats dropped, bad ticks flagged,
-- price-valid ones numbered by the receive high-water rule, keyed through the registered catalog,
-- both clocks read in their zones, prices rounded, keys colliding with stored ticks renumbered.
WITH raw AS (SELECT DISTINCT ON (seq) * FROM raw_quotes ORDER BY seq),
acc AS (SELECT * FROM raw
        WHERE broker_tz IN (SELECT name FROM pg_timezone_names())
          AND machine_tz IN (SELECT name FROM pg_timezone_names())),
lagged AS (
  SELECT *, lag(broker_epoch) OVER f AS p_e, lag(bid) OVER f AS p_b, lag(ask) OVER f AS p_a,
         lag(last) OVER f AS p_l, lag(volume) OVER f AS p_v, row_number() OVER f AS rn
  FROM acc WINDOW f AS (PARTITION BY broker_name, broker_tz, is_demo, symbol ORDER BY seq)),
kept AS (
  SELECT * FROM lagged
  WHERE rn = 1 OR NOT (broker_epoch IS NOT DISTINCT FROM p_e AND bid IS NOT DISTINCT FROM p_b
        AND ask IS NOT DISTINCT FROM p_a AND last IS NOT DISTINCT FROM p_l AND volume IS NOT DISTINCT FROM p_v)),
flagged AS (
  SELECT *, coalesce(broker_epoch < lag(broker_epoch) OVER (PARTITION BY broker_name, broker_tz, is_demo, symbol
                                                             ORDER BY seq), false) AS is_bad,
         isfinite(bid) AND abs(bid) < 9999999999.999995 AND isfinite(ask) AND abs(ask) < 9999999999.999995
         AND (last IS NULL OR (isfinite(last) AND abs(last) < 9999999999.999995))
         AND abs(volume) <= 999999999999999 AS ok
  FROM kept),
good AS (SELECT *, epoch_ms(date_trunc('millisecond', recv_local)) AS ms FROM flagged WHERE ok),
resets AS (
  SELECT *, CASE WHEN ms > coalesce(max(ms) OVER (PARTITION BY broker_name, broker_tz, is_demo, symbol ORDER BY seq
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                                    -9223372036854775807) THEN 1 ELSE 0 END AS reset
  FROM good),
grouped AS (
  SELECT *, sum(reset) OVER (PARTITION BY broker_name, broker_tz, is_demo, symbol ORDER BY seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM resets),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY broker_name, broker_tz, is_demo, symbol, grp ORDER BY seq) - 1 AS no0
  FROM grouped),
nb AS (SELECT broker_name, broker_tz, is_demo, min(seq) AS first FROM acc GROUP BY ALL),
newb AS (SELECT nb.* FROM nb WHERE NOT EXISTS (
           SELECT 1 FROM brokers b WHERE b.broker_name = nb.broker_name AND b.broker_tz = nb.broker_tz
                                     AND b.is_demo = nb.is_demo)),
allb AS (SELECT broker_id, broker_name, broker_tz, is_demo FROM brokers
         UNION ALL
         SELECT CAST((SELECT coalesce(max(broker_id), 0) FROM brokers)
                     + row_number() OVER (ORDER BY first, broker_name, broker_tz, is_demo) AS INTEGER),
                broker_name, broker_tz, is_demo FROM newb),
bids AS (SELECT broker_name, broker_tz, is_demo, min(broker_id) AS broker_id FROM allb GROUP BY ALL),
qp AS (SELECT bids.broker_id, acc.symbol, min(acc.seq) AS first
       FROM acc JOIN bids ON bids.broker_name = acc.broker_name AND bids.broker_tz = acc.broker_tz
                         AND bids.is_demo = acc.is_demo
       GROUP BY ALL),
newp AS (SELECT * FROM qp WHERE NOT EXISTS (
           SELECT 1 FROM pairs p WHERE p.broker_id = qp.broker_id AND p.symbol = qp.symbol)),
allp AS (SELECT pair_id, broker_id, symbol FROM pairs
         UNION ALL
         SELECT CAST((SELECT coalesce(max(pair_id), 0) FROM pairs)
                     + row_number() OVER (ORDER BY first, broker_id, symbol) AS INTEGER),
                broker_id, symbol FROM newp),
feeds AS (SELECT b.broker_name, b.broker_tz, b.is_demo, p.symbol, min(p.pair_id) AS pair_id
          FROM allp p JOIN allb b ON b.broker_id = p.broker_id GROUP BY ALL),
clocked AS (
  SELECT n.*, f.pair_id, make_timestamp(n.broker_epoch * 1000000) AS bw, date_trunc('millisecond', n.recv_local) AS rw
  FROM numbered n JOIN feeds f ON f.broker_name = n.broker_name AND f.broker_tz = n.broker_tz
                              AND f.is_demo = n.is_demo AND f.symbol = n.symbol),
zoned AS (SELECT *, timezone(broker_tz, bw) AS b1, timezone(machine_tz, rw) AS r1 FROM clocked),
new AS (
  SELECT pair_id,
         CASE WHEN timezone(machine_tz, r1 - INTERVAL 1 HOUR) = rw THEN r1 - INTERVAL 1 HOUR ELSE r1 END AS recv_ts,
         CAST(no0 AS INTEGER) AS tick_no,
         CASE WHEN timezone(broker_tz, b1 - INTERVAL 1 HOUR) = bw THEN b1 - INTERVAL 1 HOUR ELSE b1 END AS broker_ts,
         is_bad, CAST(bid AS DECIMAL(15,5)) AS bid, CAST(ask AS DECIMAL(15,5)) AS ask,
         CAST(last AS DECIMAL(15,5)) AS last, CAST(volume AS DECIMAL(15,0)) AS volume, seq
  FROM zoned),
marked AS (
  SELECT n.*, (EXISTS (SELECT 1 FROM ticks s WHERE s.pair_id = n.pair_id AND s.recv_ts = n.recv_ts
                                              AND s.tick_no = n.tick_no)
               OR row_number() OVER (PARTITION BY n.pair_id, n.recv_ts, n.tick_no ORDER BY n.seq) > 1) AS collides
  FROM new n),
topped AS (
  SELECT m.*, greatest((SELECT max(s.tick_no) FROM ticks s WHERE s.pair_id = m.pair_id AND s.recv_ts = m.recv_ts),
                       max(CASE WHEN NOT m.collides THEN m.tick_no END) OVER (PARTITION BY m.pair_id, m.recv_ts)) AS top
  FROM marked m)
SELECT pair_id, recv_ts,
       CAST(CASE WHEN collides THEN coalesce(top, -1)
                 + row_number() OVER (PARTITION BY pair_id, recv_ts, collides ORDER BY seq)
                 ELSE tick_no END AS INTEGER) AS tick_no,
       broker_ts, is_bad, bid, ask, last, volume
FROM topped
