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
daily AS (
  SELECT CAST(timezone('America/New_York', ts) AS DATE) AS session_date, symbol,
         sum(size)::BIGINT AS volume
  FROM trades WHERE isodow(timezone('America/New_York', ts)) <= 5
  AND hour(timezone('America/New_York', ts)) * 60 + minute(timezone('America/New_York', ts)) >= 570
  AND hour(timezone('America/New_York', ts)) * 60 + minute(timezone('America/New_York', ts)) < 960 GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY session_date ORDER BY volume DESC, symbol) AS rk
  FROM daily)
SELECT session_date, rk::INTEGER AS rank, symbol, volume FROM ranked WHERE rk <= 5
