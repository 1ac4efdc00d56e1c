-- The review topic's distinct records with the value as text.
SELECT DISTINCT topic, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS "timestamp",
       decode(value) AS value_text
FROM review_messages
