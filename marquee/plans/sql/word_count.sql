-- Occurrences of each single-space-separated word over all stored reviews.
SELECT word, count(*) AS n
FROM (SELECT unnest(string_split(content, ' ')) AS word FROM review_store WHERE content IS NOT NULL)
WHERE word <> ''
GROUP BY word
