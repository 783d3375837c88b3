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
  FROM trades GROUP BY 1, 2)
SELECT symbol, ts, open, high, low, close, volume, n_trades FROM bars
