WITH RECURSIVE bars AS (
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
  WHERE s.window_start >= make_timestamp(epoch_us(f.first_ts))),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS k FROM warm),
folded AS (
  SELECT symbol, k, window_start, window_end, gain_sum / 10 AS avg_gain, loss_sum / 10 AS avg_loss
  FROM numbered WHERE k = 1
  UNION ALL
  SELECT n.symbol, n.k, n.window_start, n.window_end,
         (f.avg_gain * 9 + n.gain_sum / 10) / 10, (f.avg_loss * 9 + n.loss_sum / 10) / 10
  FROM folded f JOIN numbered n ON n.symbol = f.symbol AND n.k = f.k + 1),
rsi AS (
  SELECT window_start, window_end, symbol, avg_gain, avg_loss, CASE WHEN avg_gain = 0 AND avg_loss = 0 THEN NULL
            WHEN avg_loss = 0 THEN 100.0
            WHEN avg_gain = 0 THEN 0.0
            ELSE 100.0 * avg_gain / (avg_gain + avg_loss) END AS rsi
FROM folded),
prices AS (SELECT window_start, symbol, max(close) AS price FROM windowed GROUP BY window_start, symbol),
compared AS (
  SELECT r.*, p.price, max(p.price) OVER earlier AS prior_price, max(r.rsi) OVER earlier AS prior_rsi
  FROM rsi r JOIN prices p USING (window_start, symbol)
  WINDOW earlier AS (
    PARTITION BY symbol, timezone('America/New_York', timezone('UTC', window_start))::DATE
    ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT window_start, window_end, symbol, price, prior_price, rsi, prior_rsi
FROM compared WHERE price > prior_price AND rsi < prior_rsi + 1e-9
