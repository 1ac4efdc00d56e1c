-- Final movie_detail rows (loose binding, constraint checks, last write wins), one per movie id
-- (highest id); per release year the five best and five worst by site rate, ties by movie id.
-- Columns of the eight replicated tables: table, loose field name, column name, text limit.
WITH cols(tbl, norm, name, lim) AS (VALUES
  ('doulist', 'id', 'id', NULL),
  ('doulist', 'movieid', 'movieid', 16),
  ('doulist', 'doulisturl', 'doulist_url', 128),
  ('doulist', 'doulistname', 'doulist_name', 128),
  ('doulist', 'doulistintr', 'doulist_intr', 1024),
  ('doulist', 'username', 'user_name', 32),
  ('doulist', 'userurl', 'user_url', 128),
  ('doulist', 'collectnum', 'collect_num', NULL),
  ('doulist', 'recommendnum', 'recommend_num', NULL),
  ('doulist', 'movienum', 'movie_num', NULL),
  ('doulist', 'doulistcrateddate', 'doulist_cratedDate', NULL),
  ('doulist', 'doulistupdateddate', 'doulist_updatedDate', NULL),
  ('doulist', 'createdtime', 'created_time', NULL),
  ('doulist', 'updatedtime', 'updated_time', NULL),
  ('doulist_movie_detail', 'id', 'id', NULL),
  ('doulist_movie_detail', 'movieid', 'movieid', 16),
  ('doulist_movie_detail', 'doulisturl', 'doulist_url', 128),
  ('doulist_movie_detail', 'createdtime', 'created_time', NULL),
  ('doulist_movie_detail', 'updatedtime', 'updated_time', NULL),
  ('film_critics', 'id', 'id', NULL),
  ('film_critics', 'movieid', 'movieid', 16),
  ('film_critics', 'filmcriticsurl', 'film_critics_url', 128),
  ('film_critics', 'title', 'title', 64),
  ('film_critics', 'username', 'user_name', 128),
  ('film_critics', 'userurl', 'user_url', 128),
  ('film_critics', 'commentrate', 'comment_rate', NULL),
  ('film_critics', 'commenttime', 'comment_time', NULL),
  ('film_critics', 'uselessnum', 'useless_num', NULL),
  ('film_critics', 'usefulnum', 'useful_num', NULL),
  ('film_critics', 'likenum', 'like_num', NULL),
  ('film_critics', 'recommendnum', 'recommend_num', NULL),
  ('film_critics', 'review', 'review', 128),
  ('film_critics', 'createdtime', 'created_time', NULL),
  ('film_critics', 'updatedtime', 'updated_time', NULL),
  ('movie_base_info', 'id', 'id', NULL),
  ('movie_base_info', 'movieid', 'movieid', 16),
  ('movie_base_info', 'moviename', 'movie_name', 64),
  ('movie_base_info', 'viewdate', 'view_date', NULL),
  ('movie_base_info', 'personalrate', 'personal_rate', NULL),
  ('movie_base_info', 'personaltags', 'personal_tags', 64),
  ('movie_base_info', 'intro', 'intro', 1024),
  ('movie_base_info', 'isviewed', 'isViewed', 1),
  ('movie_base_info', 'createdtime', 'created_time', NULL),
  ('movie_base_info', 'updatedtime', 'updated_time', NULL),
  ('movie_detail', 'id', 'id', NULL),
  ('movie_detail', 'movieid', 'movieid', 16),
  ('movie_detail', 'movieurl', 'movie_url', 128),
  ('movie_detail', 'moviename', 'movie_name', 64),
  ('movie_detail', 'director', 'director', 128),
  ('movie_detail', 'writers', 'writers', 128),
  ('movie_detail', 'stars', 'stars', 512),
  ('movie_detail', 'genres', 'genres', 32),
  ('movie_detail', 'country', 'country', 128),
  ('movie_detail', 'officialsite', 'official_site', 64),
  ('movie_detail', 'language', 'language', 32),
  ('movie_detail', 'releasedate', 'release_date', 128),
  ('movie_detail', 'alsoknownas', 'also_known_as', 128),
  ('movie_detail', 'runtime', 'runtime', 32),
  ('movie_detail', 'imdburl', 'IMDb_url', 64),
  ('movie_detail', 'siterate', 'site_rate', NULL),
  ('movie_detail', 'ratenum', 'rate_num', NULL),
  ('movie_detail', 'star5', 'star_5', 8),
  ('movie_detail', 'star4', 'star_4', 8),
  ('movie_detail', 'star3', 'star_3', 8),
  ('movie_detail', 'star2', 'star_2', 8),
  ('movie_detail', 'star1', 'star_1', 8),
  ('movie_detail', 'comparison1', 'comparison_1', 64),
  ('movie_detail', 'comparison2', 'comparison_2', 64),
  ('movie_detail', 'tags', 'tags', 128),
  ('movie_detail', 'storyline', 'storyline', 1024),
  ('movie_detail', 'alsolike1name', 'also_like_1_name', 64),
  ('movie_detail', 'alsolike1url', 'also_like_1_url', 128),
  ('movie_detail', 'alsolike2name', 'also_like_2_name', 64),
  ('movie_detail', 'alsolike2url', 'also_like_2_url', 128),
  ('movie_detail', 'alsolike3name', 'also_like_3_name', 64),
  ('movie_detail', 'alsolike3url', 'also_like_3_url', 128),
  ('movie_detail', 'alsolike4name', 'also_like_4_name', 64),
  ('movie_detail', 'alsolike4url', 'also_like_4_url', 128),
  ('movie_detail', 'alsolike5name', 'also_like_5_name', 64),
  ('movie_detail', 'alsolike5url', 'also_like_5_url', 128),
  ('movie_detail', 'alsolike6name', 'also_like_6_name', 64),
  ('movie_detail', 'alsolike6url', 'also_like_6_url', 128),
  ('movie_detail', 'alsolike7name', 'also_like_7_name', 64),
  ('movie_detail', 'alsolike7url', 'also_like_7_url', 128),
  ('movie_detail', 'alsolike8name', 'also_like_8_name', 64),
  ('movie_detail', 'alsolike8url', 'also_like_8_url', 128),
  ('movie_detail', 'alsolike9name', 'also_like_9_name', 64),
  ('movie_detail', 'alsolike9url', 'also_like_9_url', 128),
  ('movie_detail', 'alsolike10name', 'also_like_10_name', 64),
  ('movie_detail', 'alsolike10url', 'also_like_10_url', 128),
  ('movie_detail', 'essaycollecturl', 'essay_collect_url', 128),
  ('movie_detail', 'filmcriticsurl', 'film_critics_url', 128),
  ('movie_detail', 'doulistsurl', 'doulists_url', 128),
  ('movie_detail', 'viewednum', 'viewed_num', NULL),
  ('movie_detail', 'wanttoviewnum', 'want_to_view_num', NULL),
  ('movie_detail', 'imageurl', 'image_url', 128),
  ('movie_detail', 'createdtime', 'created_time', NULL),
  ('movie_detail', 'updatedtime', 'updated_time', NULL),
  ('movie_essay', 'id', 'id', NULL),
  ('movie_essay', 'movieid', 'movieid', 16),
  ('movie_essay', 'username', 'user_name', 32),
  ('movie_essay', 'userurl', 'user_url', 128),
  ('movie_essay', 'comment', 'comment', 512),
  ('movie_essay', 'commentrate', 'comment_rate', 8),
  ('movie_essay', 'commenttime', 'comment_time', NULL),
  ('movie_essay', 'createdtime', 'created_time', NULL),
  ('movie_essay', 'updatedtime', 'updated_time', NULL),
  ('tbl', 'id', 'id', NULL),
  ('tbl', 'title', 'title', 100),
  ('tbl', 'author', 'author', 40),
  ('steaming_record', 'id', 'id', 32),
  ('steaming_record', 'starttime', 'startTime', NULL),
  ('steaming_record', 'endtime', 'endTime', NULL),
  ('steaming_record', 'recordcount', 'recordCount', NULL),
  ('steaming_record', 'recordtype', 'recordType', 16),
  ('steaming_record', 'batchrecordid', 'batchRecordId', 32),
  ('steaming_record', 'createdtime', 'createdTime', NULL),
  ('steaming_record', 'updatedtime', 'updatedTime', NULL)),
recs AS (
  SELECT DISTINCT topic, "partition", "offset", value FROM change_records WHERE value IS NOT NULL),
valid AS (
  SELECT topic, "partition", "offset", decode(value) AS v,
         coalesce(json_valid(decode(value)), false) AS well_formed
  FROM recs),
texts AS (
  SELECT topic, "partition", "offset", v,
         well_formed AND json_type(CASE WHEN well_formed THEN v ELSE '{}' END) = 'OBJECT' AS ok,
         CASE WHEN well_formed THEN v ELSE '{}' END AS j
  FROM valid),
named AS (
  SELECT *, CASE WHEN ok THEN string_split(json_extract_string(j, '$.schema.name'), '.') END AS parts FROM texts),
classed AS (
  SELECT topic, "partition", "offset", v, j, ok,
         CASE WHEN len(parts) >= 2 THEN parts[-2] END AS table_name,
         ok AND coalesce(json_extract_string(j, '$.schema.name') LIKE '%.Envelope', false)
            AND coalesce(json_type(j, '$.payload.op'), 'NULL') <> 'NULL'
            AND coalesce(json_type(j, '$.payload.source'), 'NULL') <> 'NULL' AS is_full
  FROM named),
routed AS (
  SELECT *, CASE WHEN ok AND table_name IN ('doulist', 'doulist_movie_detail', 'film_critics', 'movie_base_info',
                                            'movie_detail', 'movie_essay', 'tbl', 'steaming_record')
                 THEN table_name ELSE 'rejects' END AS target,
         is_full AND json_extract_string(j, '$.payload.op') = 'd' AS deleted,
         CASE WHEN ok THEN CASE WHEN is_full THEN json_extract(j, '$.payload.after')
                                ELSE json_extract(j, '$.payload') END END AS image
  FROM classed),
entries AS (
  SELECT topic, "partition", "offset", unnest(json_keys(image)) AS k
  FROM routed WHERE target <> 'rejects' AND coalesce(json_type(image), 'NULL') = 'OBJECT'),
bound AS (
  SELECT e.topic, e."partition", e."offset", c.name, c.lim,
         json_extract_string(r.image, '$."' || e.k || '"') AS val
  FROM entries e
  JOIN routed r ON r.topic = e.topic AND r."partition" = e."partition" AND r."offset" = e."offset"
  JOIN cols c ON c.tbl = r.target AND c.norm = replace(lower(e.k), '_', '')),
per_record AS (
  SELECT topic, "partition", "offset",
         count(*) <> count(DISTINCT name) AS clash,
         max(val) FILTER (WHERE name = 'id') AS id_text,
         coalesce(bool_or(length(val) > lim), false) AS too_long
  FROM bound GROUP BY 1, 2, 3),
checked AS (
  SELECT r.topic, r."partition", r."offset", r.table_name, r.target, r.deleted, r.v,
         CASE WHEN NOT r.ok THEN 'bad_json'
              WHEN r.target = 'rejects' THEN 'no_table'
              WHEN coalesce(p.clash, false) THEN 'name_clash'
              WHEN p.id_text IS NULL THEN 'null_key'
              WHEN r.target <> 'steaming_record' AND NOT (regexp_matches(p.id_text, '^-?[0-9]+$')
                   AND coalesce(TRY_CAST(p.id_text AS BIGINT) BETWEEN -2147483648 AND 2147483647, false))
                   THEN 'key_range'
              WHEN r.target = 'tbl' AND TRY_CAST(p.id_text AS BIGINT) < 0 THEN 'negative_key'
              WHEN p.too_long THEN 'too_long' END AS reason,
         CASE WHEN r.target = 'steaming_record' THEN p.id_text
              ELSE CAST(TRY_CAST(p.id_text AS INTEGER) AS VARCHAR) END AS id_key
  FROM routed r
  LEFT JOIN per_record p ON p.topic = r.topic AND p."partition" = r."partition" AND p."offset" = r."offset"),
winners AS (
  SELECT topic, "partition", "offset", CAST(id_key AS INTEGER) AS id FROM (
    SELECT *, row_number() OVER (PARTITION BY id_key ORDER BY "offset" DESC, "partition" DESC) AS rn
    FROM checked WHERE reason IS NULL AND NOT coalesce(deleted, false) AND target = 'movie_detail')
  WHERE rn = 1),
fields AS (
  SELECT w.id, b.name, b.val
  FROM winners w
  JOIN bound b ON b.topic = w.topic AND b."partition" = w."partition" AND b."offset" = w."offset"),
rows AS (
  SELECT w.id,
         max(f.val) FILTER (WHERE f.name = 'movieid') AS movieid,
         max(f.val) FILTER (WHERE f.name = 'movie_name') AS movie_name,
         max(f.val) FILTER (WHERE f.name = 'release_date') AS release_date,
         TRY_CAST(max(f.val) FILTER (WHERE f.name = 'site_rate') AS DOUBLE) AS site_rate
  FROM winners w LEFT JOIN fields f ON f.id = w.id GROUP BY 1),
movies AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY movieid ORDER BY id DESC) AS rn
                 FROM rows WHERE movieid IS NOT NULL) WHERE rn = 1),
rated AS (
  SELECT CAST(substr(release_date, 1, 4) AS INTEGER) AS year, movieid, movie_name, site_rate
  FROM movies WHERE site_rate IS NOT NULL AND regexp_matches(release_date, '^[0-9]{4}')),
ranked AS (
  SELECT year, 'best' AS kind, row_number() OVER (PARTITION BY year ORDER BY site_rate DESC, movieid) AS rank,
         movieid, movie_name, site_rate FROM rated
  UNION ALL
  SELECT year, 'worst', row_number() OVER (PARTITION BY year ORDER BY site_rate ASC, movieid),
         movieid, movie_name, site_rate FROM rated)
SELECT year, kind, CAST(rank AS INTEGER) AS rank, movieid, movie_name, site_rate FROM ranked WHERE rank <= 5
