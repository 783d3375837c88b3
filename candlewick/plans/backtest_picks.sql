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
leaders AS (
  SELECT window_start, symbol,
         (sum(close) - sum(open))::DOUBLE / count(*) AS profit, sum(coalesce(volume, 0)) AS volume
  FROM windowed GROUP BY window_start, symbol),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY profit DESC, symbol) AS by_profit,
         row_number() OVER (PARTITION BY window_start ORDER BY volume DESC, symbol) AS by_volume
  FROM leaders),
marked AS (
  SELECT window_start, symbol, rsi, row_number() OVER w AS k, lag(rsi) OVER w AS before
  FROM rsi WINDOW w AS (PARTITION BY symbol ORDER BY window_start)),
picks AS (
  SELECT 'profit' AS kind, window_start, symbol FROM ranked
  WHERE by_profit = 1 AND profit > 0 AND epoch_us(window_start) % 300000000 = 0
  UNION ALL
  SELECT 'volume', window_start, symbol FROM ranked
  WHERE by_volume = 1 AND epoch_us(window_start) % 600000000 = 0
  UNION ALL
  SELECT 'oversold', window_start, symbol FROM marked
  WHERE rsi < 30 AND (before IS NULL OR before >= 30)),
closes AS (SELECT window_start, symbol, arg_max(close, ts) AS close FROM windowed GROUP BY window_start, symbol),
returns AS (
  SELECT a.window_start, a.symbol, a.close AS entry, b.close AS exit,
         CASE WHEN a.close <> 0 THEN (b.close - a.close)::DOUBLE / a.close::DOUBLE END AS pick_return
  FROM closes a LEFT JOIN closes b
    ON b.symbol = a.symbol AND b.window_start = a.window_start + INTERVAL 10 MINUTE),
market AS (SELECT window_start, avg(pick_return) AS market_return FROM returns GROUP BY window_start)
SELECT kind, window_start, window_start + INTERVAL 10 MINUTE AS window_end, symbol, entry, exit,
       pick_return, market_return
FROM picks JOIN returns USING (window_start, symbol) JOIN market USING (window_start)
