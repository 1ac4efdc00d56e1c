-- Per log file: samples, slow samples, worst real time, first slow line, slow share.
WITH lines AS (
  SELECT path, line,
         regexp_extract_all(text, 'user=[0-9]+\.[0-9]+ sys=[0-9]+\.[0-9]+, real=[0-9]+\.[0-9]+') AS ms
  FROM gc_log_lines),
numbered AS (SELECT path, line, ms, unnest(generate_series(1, len(ms))) AS i FROM lines WHERE len(ms) > 0),
samples AS (
  SELECT path, line,
         CAST(regexp_extract(ms[i], 'user=([0-9]+\.[0-9]+)', 1) AS DOUBLE) AS u,
         CAST(regexp_extract(ms[i], 'sys=([0-9]+\.[0-9]+)', 1) AS DOUBLE) AS s,
         CAST(regexp_extract(ms[i], 'real=([0-9]+\.[0-9]+)', 1) AS DOUBLE) AS r
  FROM numbered)
SELECT path, count(*) AS samples,
       count(*) FILTER (WHERE greatest(u, s, r) > 0.5) AS slow_samples,
       max(r) AS max_real,
       min(line) FILTER (WHERE greatest(u, s, r) > 0.5) AS first_slow_line,
       count(*) FILTER (WHERE greatest(u, s, r) > 0.5) / count(*) AS slow_share
FROM samples
GROUP BY path
