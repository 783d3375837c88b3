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
  FROM bars b, range(2) r(i)),
profits AS (
  SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, symbol,
         greatest((sum(close) - sum(open))::DOUBLE / count(*), 0.0) AS profit
  FROM windowed GROUP BY window_start, symbol),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY profit DESC, symbol) AS rk
  FROM profits),
wins AS (SELECT symbol, count(*) AS wins FROM ranked WHERE rk = 1 AND profit > 0 GROUP BY symbol),
present AS (SELECT symbol, count(*) AS windows FROM profits GROUP BY symbol)
SELECT symbol, wins, windows, wins::DOUBLE / windows AS win_share
FROM wins JOIN present USING (symbol)
