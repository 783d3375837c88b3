WITH lines_typed AS (
  SELECT file_name, modified_at, line,
         CASE WHEN json_valid(line) THEN json_type(line::JSON) END AS kind
  FROM snapshot_lines),
elements AS (
  SELECT file_name, modified_at, pos::INTEGER AS position,
         json_extract(line, '$[' || pos || ']') AS elem
  FROM (SELECT *, unnest(range(json_array_length(line)::BIGINT)) AS pos
        FROM lines_typed WHERE kind = 'ARRAY')
  UNION ALL
  SELECT file_name, modified_at, 0 AS position, line::JSON AS elem
  FROM lines_typed WHERE kind = 'OBJECT'),
fields AS (
  SELECT file_name, modified_at, position, elem,
         json_type(elem) AS elem_kind,
         json_type(elem, '$.symbol') AS symbol_kind,
         json_extract_string(elem, '$.symbol') AS symbol,
         json_extract_string(elem, '$.timestamp') AS stamp,
         json_extract_string(elem, '$.priceData.open') AS o,
         json_extract_string(elem, '$.priceData.high') AS h,
         json_extract_string(elem, '$.priceData.low') AS l,
         json_extract_string(elem, '$.priceData.close') AS c,
         json_extract_string(elem, '$.priceData.volume') AS v
  FROM elements),
valid AS (
  SELECT file_name, modified_at, position, symbol,
         timezone('America/New_York', strptime(stamp, '%Y-%m-%d %H:%M:%S')) AS ts,
         TRY_CAST(o AS DECIMAL(18,4)) AS open, TRY_CAST(h AS DECIMAL(18,4)) AS high,
         TRY_CAST(l AS DECIMAL(18,4)) AS low, TRY_CAST(c AS DECIMAL(18,4)) AS close,
         TRY_CAST(v AS DECIMAL(38,18))::BIGINT AS volume
  FROM fields
  WHERE elem_kind = 'OBJECT' AND symbol_kind = 'VARCHAR' AND length(symbol) > 0
    AND regexp_matches(stamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
    AND try_strptime(stamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND TRY_CAST(o AS DECIMAL(18,4)) IS NOT NULL AND TRY_CAST(h AS DECIMAL(18,4)) IS NOT NULL AND TRY_CAST(l AS DECIMAL(18,4)) IS NOT NULL AND TRY_CAST(c AS DECIMAL(18,4)) IS NOT NULL
    AND TRY_CAST(v AS DECIMAL(38,18)) = floor(TRY_CAST(v AS DECIMAL(38,18)))),
per_file AS (
  SELECT file_name, modified_at, max(ts) AS file_max FROM valid GROUP BY 1, 2),
marks AS (
  SELECT file_name,
         max(file_max) OVER (ORDER BY modified_at, file_name
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 2 MINUTE AS watermark
  FROM per_file),
judged AS (
  SELECT v.*, m.watermark, coalesce(v.ts <= m.watermark, false) AS late
  FROM valid v JOIN marks m USING (file_name)),
first_arrivals AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, ts
                                 ORDER BY modified_at, file_name, position) AS pick
    FROM judged)
  WHERE pick = 1),
bars AS (
  SELECT symbol, ts, open, high, low, close, volume FROM first_arrivals WHERE NOT late)
SELECT symbol, make_timestamp(epoch_us(ts)) AS ts, open, high, low, close, volume,
       make_timestamp(epoch_us(modified_at)) AS arrival_ts, file_name
FROM first_arrivals
