-- Newest stored candle per timeframe starting at or after 2025-12-01.
SELECT c.* FROM candles c
WHERE c.bucket_start >= TIMESTAMPTZ '2025-12-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY timeframe_id ORDER BY bucket_start DESC) = 1
