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
  SELECT symbol, ts, open, high, low, close, volume, arrival_ts, source
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol, ts
      ORDER BY arrival_ts, source NULLS FIRST, open NULLS FIRST, close NULLS FIRST,
               high NULLS FIRST, low NULLS FIRST, volume NULLS FIRST) AS pick
    FROM minute_bars
    WHERE open IS NOT NULL AND close IS NOT NULL)
  WHERE pick = 1),
traded AS (
  SELECT symbol, epoch_us(ts) // 60000000 AS minute, count(*) AS n_trades, sum(size) AS volume
  FROM trades
  WHERE isodow(timezone('America/New_York', ts)) <= 5
  AND hour(timezone('America/New_York', ts)) * 60 + minute(timezone('America/New_York', ts)) >= 570
  AND hour(timezone('America/New_York', ts)) * 60 + minute(timezone('America/New_York', ts)) < 960
  GROUP BY ALL),
stored AS (
  SELECT DISTINCT symbol, epoch_us(ts) // 60000000 AS minute, timezone('America/New_York', ts)::DATE AS day
  FROM bars),
missing AS (
  SELECT t.*, timezone('America/New_York', timezone('UTC', make_timestamp(minute * 60000000)))::DATE AS day
  FROM traded t ANTI JOIN stored USING (symbol, minute)),
placed AS (
  SELECT m.symbol, m.day, m.minute, m.n_trades, m.volume, count(*) FILTER (s.minute < m.minute) AS bars_before
  FROM missing m JOIN stored s ON s.symbol = m.symbol AND s.day = m.day
  GROUP BY ALL)
SELECT symbol, make_timestamp(min(minute) * 60000000) AS gap_start,
       make_timestamp((max(minute) + 1) * 60000000) AS gap_end, count(*) AS n_missing,
       sum(n_trades)::BIGINT AS n_trades, sum(volume)::BIGINT AS volume
FROM placed GROUP BY symbol, day, bars_before
