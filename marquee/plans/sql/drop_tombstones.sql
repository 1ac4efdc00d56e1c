-- Distinct records whose value is not NULL.
SELECT DISTINCT topic, "partition", "offset"
FROM change_records
WHERE value IS NOT NULL
