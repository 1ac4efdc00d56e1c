-- Messages that yield at least one accepted review.
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS ts, decode(value) AS v
  FROM review_messages WHERE value IS NOT NULL),
split AS (
  SELECT topic, "partition", "offset", ts, parts, unnest(range(len(parts))) AS pos
  FROM (SELECT *, string_split(v, '---==---') AS parts FROM recs WHERE length(v) > 0)),
pieces AS (
  SELECT topic, "partition", "offset", ts, CAST(pos AS INTEGER) AS pos, parts[pos + 1] AS piece
  FROM split WHERE length(parts[pos + 1]) > 90),
located AS (
  SELECT *, instr(piece, '/srv/crawl/reviews/') AS at_path,
         instr(piece, 'https://films.example.net/review/') AS at_url
  FROM pieces),
marked AS (
  SELECT *, at_path + 19 AS after_path, at_url + 33 AS id_start FROM located),
fields AS (
  SELECT *,
         CASE WHEN at_url > 0 AND instr(substring(piece, id_start), ':::') > 0
              THEN instr(substring(piece, id_start), ':::') + id_start - 1 ELSE 0 END AS at_sep,
         nullif(regexp_extract(CASE WHEN at_path > 0 AND at_url > after_path
                                    THEN substring(piece, after_path, at_url - after_path) END,
                               '[0-9]{5,}'), '') AS mid
  FROM marked),
parsed AS (
  SELECT *,
         CASE WHEN at_path = 0 THEN 'no_marker' WHEN at_url = 0 THEN 'no_url'
              WHEN at_sep = 0 THEN 'no_separator' WHEN mid IS NULL THEN 'no_movieid' END AS reason
  FROM fields),
reviews AS (
  SELECT topic, "partition", "offset", ts, pos, mid AS movieid,
         substring(piece, id_start, greatest(at_sep - id_start - 1, 0)) AS reviewid,
         regexp_replace(substring(piece, at_sep + 3), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS content
  FROM parsed WHERE reason IS NULL)
SELECT DISTINCT topic, "partition", "offset" FROM reviews
