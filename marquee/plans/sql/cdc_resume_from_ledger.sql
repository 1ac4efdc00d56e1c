-- What a run resumed from the stored ledger reads per topic-partition.
WITH recs AS (SELECT DISTINCT topic, "partition", "offset" FROM change_records),
present AS (SELECT topic, "partition", min("offset") AS earliest FROM recs GROUP BY 1, 2),
ledger AS (
  SELECT regexp_extract(topic_partition, '^(.*)-([0-9]+)$', 1) AS topic,
         TRY_CAST(regexp_extract(topic_partition, '^(.*)-([0-9]+)$', 2) AS INTEGER) AS "partition",
         max(TRY_CAST(until_offset AS BIGINT)) AS until_offset
  FROM offset_ledger
  WHERE group_id = 'cdc-replicator' AND regexp_matches(topic_partition, '^.*-[0-9]+$')
    AND TRY_CAST(until_offset AS BIGINT) IS NOT NULL
  GROUP BY 1, 2),
starts AS (
  SELECT p.topic, p."partition", coalesce(l.until_offset, p.earliest) AS start_offset,
         l.until_offset IS NOT NULL AS from_ledger
  FROM present p LEFT JOIN ledger l ON l.topic = p.topic AND l."partition" = p."partition")
SELECT s.topic, s."partition", s.start_offset, s.from_ledger,
       count(r."offset") AS records_read,
       coalesce(max(r."offset") + 1, s.start_offset) AS until_offset
FROM starts s
LEFT JOIN recs r ON r.topic = s.topic AND r."partition" = s."partition" AND r."offset" >= s.start_offset
GROUP BY s.topic, s."partition", s.start_offset, s.from_ledger
