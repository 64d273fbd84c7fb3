-- Status of every change record: ok, tombstone or malformed, with a reason.
WITH r AS (SELECT topic, "partition", "offset", "value", try(decode("value")) AS v FROM change_records)
SELECT topic, "partition", "offset",
  CASE WHEN "value" IS NULL THEN 'tombstone'
       WHEN v IS NOT NULL AND json_valid(v) AND json_type(v, '$.payload') = 'OBJECT' THEN 'ok'
       ELSE 'malformed' END AS status,
  CASE WHEN "value" IS NULL THEN NULL
       WHEN v IS NOT NULL AND json_valid(v) AND json_type(v, '$.payload') = 'OBJECT' THEN NULL
       WHEN v IS NULL THEN 'value is not valid UTF-8 JSON'
       WHEN NOT json_valid(v) AND strpos(v, chr(65533)) > 0 THEN 'value is not valid UTF-8 JSON'
       WHEN NOT json_valid(v) THEN 'value is not valid JSON'
       WHEN json_type(v) <> 'OBJECT' THEN 'value is not valid JSON'
       ELSE 'value has no payload object' END AS reason
FROM r
