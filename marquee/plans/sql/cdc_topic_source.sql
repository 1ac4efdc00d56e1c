-- The change topics' distinct records with key and value decoded as text.
SELECT DISTINCT topic, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS "timestamp",
       decode(key) AS key_text, decode(value) AS value_text
FROM change_records
