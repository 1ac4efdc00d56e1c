-- Ledger keys split at the last hyphen; NULL topic and partition when no digits follow it.
SELECT group_id, topic_partition,
       CASE WHEN regexp_matches(topic_partition, '^.*-[0-9]+$')
            THEN regexp_extract(topic_partition, '^(.*)-([0-9]+)$', 1) END AS topic,
       CASE WHEN regexp_matches(topic_partition, '^.*-[0-9]+$')
            THEN TRY_CAST(regexp_extract(topic_partition, '^(.*)-([0-9]+)$', 2) AS INTEGER) END AS "partition",
       TRY_CAST(until_offset AS BIGINT) AS until_offset
FROM offset_ledger
