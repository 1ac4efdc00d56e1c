-- Records of database 'catalog' except the excluded tables; tombstones are kept.
SELECT DISTINCT topic, "partition", "offset"
FROM change_records
WHERE len(string_split(topic, '.')) >= 3
  AND string_split(topic, '.')[2] = 'catalog'
  AND string_split(topic, '.')[2] || '.' || string_split(topic, '.')[3]
      NOT IN ('catalog.trick_url', 'catalog.steaming_record')
