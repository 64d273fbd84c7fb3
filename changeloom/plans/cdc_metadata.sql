-- Operation, envelope processing time and broker time of each valid change record.
WITH r AS (SELECT topic, "partition", "offset", "timestamp", try(decode("value")) AS v FROM change_records WHERE "value" IS NOT NULL)
SELECT topic, "partition", "offset", json_extract_string(v, '$.payload.op') AS operation,
       CAST(json_extract(v, '$.payload.ts_ms') AS BIGINT) AS ts_ms,
       CAST(CAST(json_extract(v, '$.payload.ts_ms') AS BIGINT) AS FLOAT) AS ts_ms_float,
       timezone('UTC', "timestamp") AS recorded_ts
FROM r WHERE v IS NOT NULL AND json_valid(v) AND json_type(v, '$.payload') = 'OBJECT'
