-- Before image of each valid change record as JSON text.
WITH r AS (SELECT topic, "partition", "offset", try(decode("value")) AS v FROM change_records WHERE "value" IS NOT NULL)
SELECT topic, "partition", "offset",
       CASE WHEN json_type(v, '$.payload.before') = 'OBJECT' THEN CAST(json_extract(v, '$.payload.before') AS VARCHAR) END AS previous_data
FROM r WHERE v IS NOT NULL AND json_valid(v) AND json_type(v, '$.payload') = 'OBJECT'
