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
numbered AS (
  SELECT symbol, ts, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS k,
         close - open AS change
  FROM bars),
changes AS (
  SELECT symbol, ts, k - 1 + 1 AS j,
         greatest(change, 0) AS gain, greatest(-change, 0) AS loss
  FROM numbered WHERE k >= 1),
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
SELECT symbol, ts, avg_gain, avg_loss, CASE WHEN avg_gain = 0 AND avg_loss = 0 THEN NULL
            WHEN avg_loss = 0 THEN 100.0
            WHEN avg_gain = 0 THEN 0.0
            ELSE 100.0 * avg_gain / (avg_gain + avg_loss) END AS rsi
FROM folded
