-- Capture and delivery delay of each distinct valid change record.
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", try(decode("value")) AS v FROM change_records WHERE "value" IS NOT NULL
)
SELECT topic, "partition", "offset", json_extract_string(v, '$.payload.op') AS op,
  CAST(json_extract(v, '$.payload.ts_ms') AS BIGINT) - CAST(json_extract(v, '$.payload.source.ts_ms') AS BIGINT) AS capture_ms,
  epoch_ms("timestamp") - CAST(json_extract(v, '$.payload.source.ts_ms') AS BIGINT) AS delivery_ms
FROM r WHERE v IS NOT NULL AND json_valid(v) AND json_type(v, '$.payload') = 'OBJECT'
