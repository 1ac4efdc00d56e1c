-- Every pause-time sample of every line, slow when a time is above 0.5 s.
WITH lines AS (
  SELECT path, line,
         regexp_extract_all(text, 'user=[0-9]+\.[0-9]+ sys=[0-9]+\.[0-9]+, real=[0-9]+\.[0-9]+') AS ms
  FROM gc_log_lines),
numbered AS (SELECT path, line, ms, unnest(generate_series(1, len(ms))) AS i FROM lines WHERE len(ms) > 0),
samples AS (
  SELECT path, line, CAST(i AS INTEGER) AS match_no,
         CAST(regexp_extract(ms[i], 'user=([0-9]+\.[0-9]+)', 1) AS DOUBLE) AS "user",
         CAST(regexp_extract(ms[i], 'sys=([0-9]+\.[0-9]+)', 1) AS DOUBLE) AS "sys",
         CAST(regexp_extract(ms[i], 'real=([0-9]+\.[0-9]+)', 1) AS DOUBLE) AS "real"
  FROM numbered)
SELECT path, line, match_no, "user", "sys", "real", greatest("user", "sys", "real") > 0.5 AS slow
FROM samples
