-- One search document per distinct valid change record; the id is topic+partition+offset.
WITH r AS (SELECT DISTINCT topic, "partition", "offset", try(decode("value")) AS v FROM change_records WHERE "value" IS NOT NULL)
SELECT topic AS _index, topic || '+' || CAST("partition" AS VARCHAR) || '+' || CAST("offset" AS VARCHAR) AS _id,
       CAST(json_extract(v, '$.payload') AS VARCHAR) AS _source
FROM r WHERE v IS NOT NULL AND json_valid(v) AND json_type(v, '$.payload') = 'OBJECT' AND json_type(v, '$.schema') = 'OBJECT'
