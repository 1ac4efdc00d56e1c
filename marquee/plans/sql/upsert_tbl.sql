-- Final title/author table: loose field binding, constraint checks, full events' after image, last write wins.
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", decode(value) AS v FROM change_records WHERE value IS NOT NULL),
parsed AS (
  SELECT *, string_split(json_extract_string(v, '$.schema.name'), '.') AS parts
  FROM recs WHERE json_valid(v) AND json_type(v) = 'OBJECT'),
events AS (
  SELECT *,
         coalesce(json_extract_string(v, '$.schema.name') LIKE '%.Envelope', false)
           AND json_extract(v, '$.payload.op') IS NOT NULL AND json_type(v, '$.payload.op') <> 'NULL'
           AND json_extract(v, '$.payload.source') IS NOT NULL AND json_type(v, '$.payload.source') <> 'NULL'
           AS is_full
  FROM parsed WHERE len(parts) >= 2 AND parts[-2] = 'tbl'),
images AS (
  SELECT "partition", "offset",
         CASE WHEN is_full THEN json_extract(v, '$.payload.after') ELSE json_extract(v, '$.payload') END AS image,
         is_full AND json_extract_string(v, '$.payload.op') = 'd' AS deleted
  FROM events),
bound AS (
  SELECT "partition", "offset", image,
         list_filter(json_keys(image), lambda k: replace(lower(k), '_', '') IN ('id', 'title', 'author')) AS keys
  FROM images WHERE NOT deleted AND json_type(image) = 'OBJECT'),
fields AS (
  SELECT "partition", "offset",
         len(keys) <> len(list_distinct(list_transform(keys, lambda k: replace(lower(k), '_', '')))) AS clash,
         json_extract_string(image, '$."' || list_filter(keys, lambda k: replace(lower(k), '_', '') = 'id')[1] || '"') AS id_text,
         json_extract_string(image, '$."' || list_filter(keys, lambda k: replace(lower(k), '_', '') = 'title')[1] || '"') AS title,
         json_extract_string(image, '$."' || list_filter(keys, lambda k: replace(lower(k), '_', '') = 'author')[1] || '"') AS author
  FROM bound),
accepted AS (
  SELECT * FROM fields
  WHERE NOT clash AND id_text IS NOT NULL AND regexp_matches(id_text, '^-?[0-9]+$')
    AND TRY_CAST(id_text AS BIGINT) BETWEEN -2147483648 AND 2147483647
    AND CAST(id_text AS BIGINT) >= 0
    AND coalesce(length(title) <= 100, true) AND coalesce(length(author) <= 40, true))
SELECT CAST(id_text AS INTEGER) AS id, title, author FROM (
  SELECT *, row_number() OVER (PARTITION BY CAST(id_text AS INTEGER) ORDER BY "offset" DESC, "partition" DESC) AS rn
  FROM accepted)
WHERE rn = 1
