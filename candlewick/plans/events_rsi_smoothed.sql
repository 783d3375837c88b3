WITH RECURSIVE trades AS (
  SELECT event_type AS symbol, ts, event_id, value, value::DECIMAL(18,4) AS price,
         CASE WHEN regexp_matches(trim(props->>'k'), '^[+-]?[0-9]{1,18}$')
              THEN trim(props->>'k')::BIGINT END AS size
  FROM events
  WHERE event_type IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL),
bars AS (
  SELECT symbol, make_timestamp(epoch_us(ts) // 3600000000 * 3600000000) AS ts,
         first(price ORDER BY ts, event_id, value) AS open,
         max(price) AS high, min(price) AS low,
         last(price ORDER BY ts, event_id, value) AS close,
         sum(coalesce(size, 0))::BIGINT AS volume, count(*) AS n_trades
  FROM trades GROUP BY 1, 2),
windowed AS (
  SELECT b.*, make_timestamp((epoch_us(b.ts) // 3600000000 - r.i) * 3600000000) AS window_start
  FROM bars b, range(10) r(i)),
sums AS (
  SELECT window_start, window_start + INTERVAL 10 HOUR AS window_end, symbol,
         sum(CASE WHEN close - open > 0 THEN close - open ELSE 0 END)::DOUBLE AS gain_sum,
         sum(CASE WHEN close - open < 0 THEN open - close ELSE 0 END)::DOUBLE AS loss_sum,
         count(*) AS n_bars
  FROM windowed GROUP BY window_start, symbol),
warm AS (
  SELECT s.* FROM sums s
  JOIN (SELECT symbol, min(ts) AS first_ts FROM bars GROUP BY symbol) f USING (symbol)
  WHERE s.window_start >= f.first_ts),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS k FROM warm),
folded AS (
  SELECT symbol, k, window_start, window_end, gain_sum / 10 AS avg_gain, loss_sum / 10 AS avg_loss
  FROM numbered WHERE k = 1
  UNION ALL
  SELECT n.symbol, n.k, n.window_start, n.window_end,
         (f.avg_gain * 9 + n.gain_sum / 10) / 10, (f.avg_loss * 9 + n.loss_sum / 10) / 10
  FROM folded f JOIN numbered n ON n.symbol = f.symbol AND n.k = f.k + 1)
SELECT window_start, window_end, symbol, avg_gain, avg_loss, CASE WHEN avg_gain = 0 AND avg_loss = 0 THEN NULL
            WHEN avg_loss = 0 THEN 100.0
            WHEN avg_gain = 0 THEN 0.0
            ELSE 100.0 * avg_gain / (avg_gain + avg_loss) END AS rsi
FROM folded
