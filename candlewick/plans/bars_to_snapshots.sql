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
chunked AS (
  SELECT *, ((row_number() OVER (PARTITION BY ts ORDER BY symbol) - 1) // 50)::INTEGER AS chunk
  FROM bars)
SELECT make_timestamp(epoch_us(ts)) AS ts, chunk, count(*)::INTEGER AS n_bars,
       to_json(list({'symbol': symbol,
          'timestamp': strftime(timezone('America/New_York', ts), '%Y-%m-%d %H:%M:%S'),
          'priceData': {'open': open::VARCHAR, 'high': high::VARCHAR, 'low': low::VARCHAR,
                        'close': close::VARCHAR, 'volume': volume::VARCHAR}} ORDER BY symbol))::VARCHAR AS line
FROM chunked GROUP BY ts, chunk
