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
numbered AS (
  SELECT symbol, ts, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS k,
         close - lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS change
  FROM bars),
changes AS (
  SELECT symbol, ts, k - 2 + 1 AS j,
         greatest(change, 0) AS gain, greatest(-change, 0) AS loss
  FROM numbered WHERE k >= 2),
seed AS (
  SELECT symbol, 10 AS j, sum(gain)::DOUBLE / 10 AS avg_gain, sum(loss)::DOUBLE / 10 AS avg_loss
  FROM changes WHERE j <= 10 GROUP BY symbol HAVING count(*) = 10),
folded AS (
  SELECT s.symbol, s.j, c.ts, s.avg_gain, s.avg_loss
  FROM seed s JOIN changes c ON c.symbol = s.symbol AND c.j = 10
  UNION ALL
  SELECT c.symbol, c.j, c.ts, (f.avg_gain * 9 + c.gain::DOUBLE) / 10,
         (f.avg_loss * 9 + c.loss::DOUBLE) / 10
  FROM folded f JOIN changes c ON c.symbol = f.symbol AND c.j = f.j + 1)
SELECT symbol, make_timestamp(epoch_us(ts)) AS ts, avg_gain, avg_loss, CASE WHEN avg_gain = 0 AND avg_loss = 0 THEN NULL
            WHEN avg_loss = 0 THEN 100.0
            WHEN avg_gain = 0 THEN 0.0
            ELSE 100.0 * avg_gain / (avg_gain + avg_loss) END AS rsi
FROM folded
