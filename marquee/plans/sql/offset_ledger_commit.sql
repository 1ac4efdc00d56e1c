-- Exclusive end offset of every topic-partition after the whole log is replicated.
SELECT 'cdc-replicator' AS group_id,
       topic || '-' || CAST("partition" AS VARCHAR) AS topic_partition,
       max("offset") + 1 AS until_offset
FROM change_records
GROUP BY topic, "partition"
