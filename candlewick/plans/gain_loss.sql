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
  SELECT b.*, make_timestamp((epoch_us(b.ts) // 60000000 - r.i) * 60000000) AS window_start
  FROM bars b, range(10) r(i)),
sums AS (
  SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, symbol,
         sum(CASE WHEN close - open > 0 THEN close - open ELSE 0 END)::DOUBLE AS gain_sum,
         sum(CASE WHEN close - open < 0 THEN open - close ELSE 0 END)::DOUBLE AS loss_sum,
         count(*) AS n_bars
  FROM windowed GROUP BY window_start, symbol),
warm AS (
  SELECT s.* FROM sums s
  JOIN (SELECT symbol, min(ts) AS first_ts FROM bars GROUP BY symbol) f USING (symbol)
  WHERE s.window_start >= make_timestamp(epoch_us(f.first_ts)))
SELECT window_start, window_end, symbol, gain_sum, loss_sum, n_bars FROM sums
