-- Identity change records in the 10-column history layout.
WITH r AS (
  SELECT try(decode("value")) AS v, "timestamp" FROM change_records
  WHERE topic = 'cdcsrv.public.person_identity' AND "value" IS NOT NULL
), p AS (
  SELECT json_extract(v, '$.payload') AS p, "timestamp" FROM r
  WHERE v IS NOT NULL AND json_valid(v) AND json_type(v, '$.payload') = 'OBJECT'
)
SELECT
  CAST(CASE WHEN json_type(p, '$.after') = 'OBJECT' THEN json_extract(p, '$.after.id')
            ELSE json_extract(p, '$.before.id') END AS INTEGER) AS id,
  CAST(DATE '1970-01-01' + CAST(json_extract(p, '$.after.login_date') AS INTEGER) AS DATE) AS login_date,
  json_extract_string(p, '$.after.first_name') AS first_name,
  json_extract_string(p, '$.after.last_name') AS last_name,
  json_extract_string(p, '$.after.address') AS address,
  CAST(json_extract(p, '$.after.active') AS BOOLEAN) AS active,
  CASE WHEN json_type(p, '$.before') = 'OBJECT' THEN CAST(json_extract(p, '$.before') AS VARCHAR) END AS previous_data,
  json_extract_string(p, '$.op') AS operation,
  CAST(json_extract(p, '$.ts_ms') AS BIGINT) AS ts_ms,
  timezone('UTC', "timestamp") AS recorded_ts
FROM p
