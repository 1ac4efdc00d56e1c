-- A movie's non-NULL comments joined in id order ('' when none).
SELECT movieid, coalesce(string_agg(comment, '' ORDER BY id), '') AS content, count(comment) AS comments
FROM short_comments
WHERE movieid IS NOT NULL
GROUP BY movieid
