-- Stored start offset of every topic-partition present, NULL meaning the earliest.
WITH present AS (SELECT DISTINCT topic, "partition" FROM change_records),
ledger AS (
  SELECT regexp_extract(topic_partition, '^(.*)-([0-9]+)$', 1) AS topic,
         TRY_CAST(regexp_extract(topic_partition, '^(.*)-([0-9]+)$', 2) AS INTEGER) AS "partition",
         max(TRY_CAST(until_offset AS BIGINT)) AS until_offset
  FROM offset_ledger
  WHERE group_id = 'cdc-replicator' AND regexp_matches(topic_partition, '^.*-[0-9]+$')
    AND TRY_CAST(until_offset AS BIGINT) IS NOT NULL
  GROUP BY 1, 2)
SELECT p.topic, p."partition", l.until_offset AS start_offset, l.until_offset IS NOT NULL AS from_ledger
FROM present p LEFT JOIN ledger l ON l.topic = p.topic AND l."partition" = p."partition"
