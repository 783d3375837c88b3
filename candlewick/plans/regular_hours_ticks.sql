WITH trades AS (
  SELECT trade_id, symbol, ts, seq, price, size, venue, cond, received_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY trade_id
      ORDER BY received_at, seq, ts, symbol, price, size, venue NULLS FIRST, cond NULLS FIRST)
        AS pick
    FROM ticks
    WHERE price IS NOT NULL AND size IS NOT NULL)
  WHERE pick = 1)
SELECT trade_id, symbol, make_timestamp(epoch_us(ts)) AS ts, seq, price, size, venue, cond, make_timestamp(epoch_us(received_at)) AS received_at
FROM trades
WHERE isodow(timezone('America/New_York', ts)) <= 5
  AND hour(timezone('America/New_York', ts)) * 60 + minute(timezone('America/New_York', ts)) >= 570
  AND hour(timezone('America/New_York', ts)) * 60 + minute(timezone('America/New_York', ts)) < 960
