-- Link table after registering brokers, pairs and alias links for every accepted quote feed.
WITH acc AS (SELECT * FROM raw_quotes
             WHERE broker_tz IN (SELECT name FROM pg_timezone_names())
               AND machine_tz IN (SELECT name FROM pg_timezone_names())),
nb AS (SELECT broker_name, broker_tz, is_demo, min(seq) AS first FROM acc GROUP BY ALL),
newb AS (SELECT nb.* FROM nb WHERE NOT EXISTS (
           SELECT 1 FROM brokers b WHERE b.broker_name = nb.broker_name AND b.broker_tz = nb.broker_tz
                                     AND b.is_demo = nb.is_demo)),
allb AS (SELECT broker_id, broker_name, broker_tz, is_demo FROM brokers
         UNION ALL
         SELECT CAST((SELECT coalesce(max(broker_id), 0) FROM brokers)
                     + row_number() OVER (ORDER BY first, broker_name, broker_tz, is_demo) AS INTEGER),
                broker_name, broker_tz, is_demo FROM newb),
bid AS (SELECT broker_name, broker_tz, is_demo, min(broker_id) AS broker_id FROM allb GROUP BY ALL),
qp AS (SELECT bid.broker_id, acc.symbol, min(acc.seq) AS first
       FROM acc JOIN bid ON bid.broker_name = acc.broker_name AND bid.broker_tz = acc.broker_tz
                        AND bid.is_demo = acc.is_demo
       GROUP BY ALL),
newp AS (SELECT * FROM qp WHERE NOT EXISTS (
           SELECT 1 FROM pairs p WHERE p.broker_id = qp.broker_id AND p.symbol = qp.symbol)),
allp AS (SELECT pair_id, broker_id, symbol FROM pairs
         UNION ALL
         SELECT CAST((SELECT coalesce(max(pair_id), 0) FROM pairs)
                     + row_number() OVER (ORDER BY first, broker_id, symbol) AS INTEGER),
                broker_id, symbol FROM newp),
scope AS (SELECT DISTINCT allp.pair_id, allp.symbol
          FROM qp JOIN allp ON allp.broker_id = qp.broker_id AND allp.symbol = qp.symbol),
unlinked AS (SELECT * FROM scope WHERE pair_id NOT IN (SELECT pair_id FROM pair_aliases)),
byname AS (SELECT alias AS symbol, min(alias_id) AS alias_id FROM aliases GROUP BY alias),
missing AS (SELECT DISTINCT symbol FROM unlinked WHERE symbol NOT IN (SELECT symbol FROM byname)),
created AS (SELECT symbol, CAST((SELECT coalesce(max(alias_id), 0) FROM aliases)
                                + row_number() OVER (ORDER BY symbol) AS INTEGER) AS alias_id FROM missing),
names AS (SELECT * FROM byname UNION ALL SELECT * FROM created)
SELECT pair_id, alias_id FROM pair_aliases
UNION
SELECT u.pair_id, n.alias_id FROM unlinked u JOIN names n ON n.symbol = u.symbol
