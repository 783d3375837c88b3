WITH bars AS (
  SELECT symbol, ts, open, high, low, close, volume, arrival_ts, source
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, ts
      ORDER BY arrival_ts, source NULLS FIRST, open NULLS FIRST, close NULLS FIRST,
               high NULLS FIRST, low NULLS FIRST, volume NULLS FIRST) AS pick
    FROM minute_bars
    WHERE open IS NOT NULL AND close IS NOT NULL)
  WHERE pick = 1)
SELECT symbol, make_timestamp(epoch_us(ts)) AS ts, close - open AS change FROM bars
