-- Movies with both reviews and comments: both joined texts, reviews first.
WITH r AS (
  SELECT split_part(row_key, '-', 1) AS movieid, string_agg(content, '' ORDER BY row_key) AS review_content
  FROM review_store WHERE content IS NOT NULL GROUP BY 1),
c AS (
  SELECT movieid, coalesce(string_agg(comment, '' ORDER BY id), '') AS comment_content
  FROM short_comments WHERE movieid IS NOT NULL GROUP BY movieid)
SELECT r.movieid, review_content, comment_content, review_content || comment_content AS content
FROM r JOIN c ON r.movieid = c.movieid
