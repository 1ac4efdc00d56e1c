-- Target of each record: its table when it is one of the eight replicated tables, else the rejects.
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", decode(value) AS v FROM change_records WHERE value IS NOT NULL),
named AS (
  SELECT topic, "partition", "offset",
         CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT'
              THEN string_split(json_extract_string(v, '$.schema.name'), '.') END AS parts
  FROM recs),
tables AS (SELECT topic, "partition", "offset", CASE WHEN len(parts) >= 2 THEN parts[-2] END AS table_name FROM named)
SELECT topic, "partition", "offset", table_name,
       CASE WHEN table_name IN ('doulist', 'doulist_movie_detail', 'film_critics', 'movie_base_info', 'movie_detail',
                                'movie_essay', 'tbl', 'steaming_record') THEN table_name ELSE 'rejects' END AS target
FROM tables
