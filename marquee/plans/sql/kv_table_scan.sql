-- Every stored review with the movie id before the key's first hyphen.
SELECT row_key, split_part(row_key, '-', 1) AS movieid, content
FROM review_store
