-- Daily mean spread of each EURUSD feed and its distance from that day's mean over the feeds.
WITH daily AS (
  SELECT t.pair_id, CAST(t.broker_ts AS DATE) AS broker_date,
         avg(CAST(t.ask - t.bid AS DOUBLE)) AS mean_spread, count(*) AS ticks
  FROM ticks t
  JOIN pair_aliases l ON l.pair_id = t.pair_id
  JOIN aliases a ON a.alias_id = l.alias_id
  WHERE a.alias = 'EURUSD'
  GROUP BY t.pair_id, CAST(t.broker_ts AS DATE)
)
SELECT d.pair_id, p.broker_id, d.broker_date, d.mean_spread, d.ticks,
       d.mean_spread - avg(d.mean_spread) OVER (PARTITION BY d.broker_date) AS spread_vs_peers
FROM daily d JOIN pairs p ON p.pair_id = d.pair_id
