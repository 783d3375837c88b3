WITH bodies AS (
  SELECT payload_id, round_id, requested_symbol, fetched_at, body
  FROM quote_payloads
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'),
keyed AS (
  SELECT *, list_filter(json_keys(body), lambda k: starts_with(k, 'Time'))[1] AS series_key
  FROM bodies),
series AS (
  SELECT payload_id, round_id, fetched_at,
         coalesce(json_extract_string(body, '$."Meta Data"."2. Symbol"'), requested_symbol)
           AS symbol,
         CASE WHEN json_extract_string(body, '$."Meta Data"."6. Time Zone"') = 'US/Eastern'
              THEN 'America/New_York'
              ELSE coalesce(json_extract_string(body, '$."Meta Data"."6. Time Zone"'),
                            'America/New_York') END AS zone,
         regexp_extract(series_key, '\(([^)]*)\)', 1) AS interval,
         json_extract(body, '$."' || series_key || '"') AS series
  FROM keyed WHERE series_key IS NOT NULL),
entries AS (
  SELECT payload_id, round_id, fetched_at, symbol, zone, interval, k AS stamp,
         json_extract(series, '$."' || k || '"') AS entry
  FROM (SELECT *, unnest(json_keys(series)) AS k FROM series
        WHERE json_type(series) = 'OBJECT')),
typed AS (
  SELECT payload_id, round_id, fetched_at, symbol, interval,
         CASE WHEN regexp_matches(stamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN timezone(zone, try_strptime(stamp, '%Y-%m-%d %H:%M:%S')) END AS ts,
         TRY_CAST(json_extract_string(entry, '$."1. open"') AS DECIMAL(18,4)) AS open,
         TRY_CAST(json_extract_string(entry, '$."2. high"') AS DECIMAL(18,4)) AS high,
         TRY_CAST(json_extract_string(entry, '$."3. low"') AS DECIMAL(18,4)) AS low,
         TRY_CAST(json_extract_string(entry, '$."4. close"') AS DECIMAL(18,4)) AS close,
         TRY_CAST(json_extract_string(entry, '$."5. volume"') AS DECIMAL(38,18)) AS v
  FROM entries),
flat AS (
  SELECT payload_id, round_id, fetched_at, symbol, interval, ts, open, high, low, close,
         v::BIGINT AS volume
  FROM typed
  WHERE ts IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
    AND close IS NOT NULL AND v IS NOT NULL AND v = floor(v))
SELECT payload_id, interval, symbol, make_timestamp(epoch_us(ts)) AS ts, open, high, low, close, volume,
       make_timestamp(epoch_us(fetched_at)) AS fetched_at
FROM flat
