WITH trades AS (
  SELECT trade_id, symbol, ts, seq, price, size, venue, cond, received_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY trade_id
      ORDER BY received_at, seq, ts, symbol, price, size, venue NULLS FIRST, cond NULLS FIRST)
        AS pick
    FROM ticks
    WHERE price IS NOT NULL AND size IS NOT NULL)
  WHERE pick = 1),
bars AS (
  SELECT symbol, to_timestamp(epoch_us(ts) // 60000000 * 60) AS ts,
         first(price ORDER BY ts, seq, trade_id) AS open,
         max(price) AS high, min(price) AS low,
         last(price ORDER BY ts, seq, trade_id) AS close,
         sum(size)::BIGINT AS volume, count(*) AS n_trades
  FROM trades GROUP BY 1, 2),
windowed AS (
  SELECT b.*, make_timestamp((epoch_us(b.ts) // 300000000 - r.i) * 300000000) AS window_start
  FROM bars b, range(2) r(i)),
profits AS (
  SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, symbol,
         greatest((sum(close) - sum(open))::DOUBLE / count(*), 0.0) AS profit
  FROM windowed GROUP BY window_start, symbol),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY profit DESC, symbol) AS rk
  FROM profits)
SELECT window_start, window_end,
       CASE WHEN profit > 0 THEN symbol END AS symbol,
       CASE WHEN profit > 0 THEN profit ELSE 0.0 END AS profit
FROM ranked WHERE rk = 1
