WITH trades AS (
  SELECT trade_id, symbol, ts, seq, price, size, venue, cond, received_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY trade_id
      ORDER BY received_at, seq, ts, symbol, price, size, venue NULLS FIRST, cond NULLS FIRST)
        AS pick
    FROM ticks
    WHERE price IS NOT NULL AND size IS NOT NULL AND received_at <= ts + INTERVAL 1 DAY)
  WHERE pick = 1),
bars AS (
  SELECT symbol, to_timestamp(epoch_us(ts) // 60000000 * 60) AS ts,
         first(price ORDER BY ts, seq, trade_id) AS open,
         max(price) AS high, min(price) AS low,
         last(price ORDER BY ts, seq, trade_id) AS close,
         sum(size)::BIGINT AS volume, count(*) AS n_trades
  FROM trades GROUP BY 1, 2)
SELECT symbol, make_timestamp(epoch_us(ts)) AS ts, open, high, low, close, volume, n_trades FROM bars
