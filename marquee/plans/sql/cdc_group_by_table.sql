-- Non-tombstone records per table name (second-to-last dotted part of schema.name; NULL forms a group).
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", decode(value) AS v FROM change_records WHERE value IS NOT NULL),
named AS (
  SELECT CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT'
              THEN string_split(json_extract_string(v, '$.schema.name'), '.') END AS parts
  FROM recs)
SELECT CASE WHEN len(parts) >= 2 THEN parts[-2] END AS table_name, count(*) AS records
FROM named
GROUP BY 1
