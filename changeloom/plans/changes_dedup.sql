-- One row per (topic, partition, offset); copies are identical.
SELECT DISTINCT "key", "value", topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", timestampType
FROM change_records
