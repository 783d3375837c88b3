WITH trades AS (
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
  SELECT b.*, make_timestamp((epoch_us(b.ts) // 18000000000 - r.i) * 18000000000) AS window_start
  FROM bars b, range(2) r(i)),
profits AS (
  SELECT window_start, window_start + INTERVAL 10 HOUR AS window_end, symbol,
         greatest((sum(close) - sum(open))::DOUBLE / count(*), 0.0) AS profit
  FROM windowed GROUP BY window_start, symbol),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY profit DESC, symbol) AS rk
  FROM profits)
SELECT window_start, window_end,
       CASE WHEN profit > 0 THEN symbol END AS symbol,
       CASE WHEN profit > 0 THEN profit ELSE 0.0 END AS profit
FROM ranked WHERE rk = 1
