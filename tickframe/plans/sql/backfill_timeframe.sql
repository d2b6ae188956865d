-- Ten-minute candles over archived and stored ticks for every pair that had none of that length.
WITH imported AS (
-- Archive lines parsed by their file's header; lines whose fields do not all parse are left out; one row per tick key.
WITH h AS (SELECT file_name, string_split(trim(line), ',') AS names FROM archive_lines WHERE line_no = 1),
b AS (SELECT a.file_name, a.line_no, string_split(regexp_replace(a.line, '\r$', ''), ',') AS f, h.names
      FROM archive_lines a JOIN h ON h.file_name = a.file_name
      WHERE a.line_no > 1 AND a.line <> '\.' AND trim(a.line) <> ''),
v AS (
  SELECT *,
    f[list_position(names, 'pair_id')] AS s_pair, f[list_position(names, 'loctimestamp')] AS s_recv,
    f[list_position(names, 'tick_cnt')] AS s_no, f[list_position(names, 'ttimestamp')] AS s_broker,
    f[list_position(names, 'isbadtick')] AS s_bad, f[list_position(names, 'dbid')] AS s_bid,
    f[list_position(names, 'dask')] AS s_ask, f[list_position(names, 'dlast')] AS s_last,
    f[list_position(names, 'dvolume')] AS s_vol
  FROM b WHERE len(f) = len(names) AND len(names) = 9),
ok AS (
  SELECT * FROM v
  WHERE regexp_full_match(s_pair, '-?\d+') AND regexp_full_match(s_no, '-?\d+')
    AND regexp_full_match(s_recv, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?[+-]\d{2}(:?\d{2})?')
    AND regexp_full_match(s_broker, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?[+-]\d{2}(:?\d{2})?')
    AND s_bad IN ('t', 'f')
    AND regexp_full_match(s_bid, '-?\d+(\.\d+)?') AND regexp_full_match(s_ask, '-?\d+(\.\d+)?')
    AND (coalesce(s_last, '') = '' OR regexp_full_match(s_last, '-?\d+(\.\d+)?'))
    AND regexp_full_match(s_vol, '-?\d+')),
t AS (
  SELECT CAST(s_pair AS INTEGER) AS pair_id, CAST(s_recv AS TIMESTAMPTZ) AS recv_ts,
         CAST(s_no AS INTEGER) AS tick_no, CAST(s_broker AS TIMESTAMPTZ) AS broker_ts, s_bad = 't' AS is_bad,
         CAST(s_bid AS DECIMAL(15,5)) AS bid, CAST(s_ask AS DECIMAL(15,5)) AS ask,
         CAST(nullif(s_last, '') AS DECIMAL(15,5)) AS last, CAST(s_vol AS DECIMAL(15,0)) AS volume
  FROM ok)
SELECT DISTINCT ON (pair_id, recv_ts, tick_no) * FROM t
),
history AS (
  SELECT pair_id, recv_ts, tick_no, broker_ts, bid, ask, volume FROM ticks
  UNION ALL
  SELECT pair_id, recv_ts, tick_no, broker_ts, bid, ask, volume FROM imported i
  WHERE NOT EXISTS (SELECT 1 FROM ticks t WHERE t.pair_id = i.pair_id AND t.recv_ts = i.recv_ts AND t.tick_no = i.tick_no)),
added AS (
  SELECT pair_id, CAST((SELECT max(timeframe_id) FROM timeframes) + row_number() OVER (ORDER BY pair_id) AS INTEGER) AS timeframe_id
  FROM pairs WHERE pair_id <> 1 AND pair_id NOT IN (SELECT pair_id FROM timeframes WHERE seconds = 600))
SELECT timeframe_id, to_timestamp(epoch_us(broker_ts) // 600000000 * 600) AS bucket_start,
       arg_min(bid, (recv_ts, tick_no)) AS open_bid, arg_min(ask, (recv_ts, tick_no)) AS open_ask,
       max(bid) AS high_bid, max(ask) AS high_ask, min(bid) AS low_bid, min(ask) AS low_ask,
       arg_max(bid, (recv_ts, tick_no)) AS close_bid, arg_max(ask, (recv_ts, tick_no)) AS close_ask,
       CAST(sum(volume) AS DECIMAL(15,0)) AS trade_volume, CAST(count(*) AS DECIMAL(15,0)) AS tick_volume
FROM history JOIN added USING (pair_id) GROUP BY ALL
