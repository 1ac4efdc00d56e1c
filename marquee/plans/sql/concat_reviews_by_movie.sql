-- A movie's non-NULL review contents joined in row-key order.
SELECT split_part(row_key, '-', 1) AS movieid,
       string_agg(content, '' ORDER BY row_key) AS content,
       count(*) AS reviews
FROM review_store
WHERE content IS NOT NULL
GROUP BY 1
