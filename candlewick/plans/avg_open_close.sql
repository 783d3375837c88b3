WITH bars AS (
  SELECT symbol, ts, open, high, low, close, volume, arrival_ts, source
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, ts
      ORDER BY arrival_ts, source NULLS FIRST, open NULLS FIRST, close NULLS FIRST,
               high NULLS FIRST, low NULLS FIRST, volume NULLS FIRST) AS pick
    FROM minute_bars
    WHERE open IS NOT NULL AND close IS NOT NULL)
  WHERE pick = 1),
windowed AS (
  SELECT b.*, make_timestamp((epoch_us(b.ts) // 300000000 - r.i) * 300000000) AS window_start
  FROM bars b, range(2) r(i))
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, symbol,
       sum(open)::DOUBLE / count(*) AS avg_open, sum(close)::DOUBLE / count(*) AS avg_close,
       count(*) AS n_bars
FROM windowed GROUP BY window_start, symbol
