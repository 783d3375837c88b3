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
bars AS (SELECT symbol, ts, size AS volume FROM trades),
windowed AS (
  SELECT b.*, make_timestamp((epoch_us(b.ts) // 600000000 - r.i) * 600000000) AS window_start
  FROM bars b, range(1) r(i)),
volumes AS (
  SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, symbol,
         sum(coalesce(volume, 0))::BIGINT AS volume, count(*) AS n_bars
  FROM windowed GROUP BY window_start, symbol),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY volume DESC, symbol) AS rk
  FROM volumes)
SELECT window_start, window_end, symbol, volume FROM ranked WHERE rk = 1
