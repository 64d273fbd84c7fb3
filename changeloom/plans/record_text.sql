-- Key and value of every change record as text (invalid UTF-8 would give null here).
SELECT try(decode("key")) AS "key", try(decode("value")) AS "value", topic, "partition", "offset",
       timezone('UTC', "timestamp") AS "timestamp"
FROM change_records
