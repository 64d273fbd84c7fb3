-- The ten smallest document ids of the change-topic index pattern, with a capped total.
WITH r AS (SELECT DISTINCT topic, "partition", "offset", try(decode("value")) AS v FROM change_records WHERE "value" IS NOT NULL),
d AS (
  SELECT topic AS _index, topic || '+' || CAST("partition" AS VARCHAR) || '+' || CAST("offset" AS VARCHAR) AS _id
  FROM r WHERE v IS NOT NULL AND json_valid(v) AND json_type(v, '$.payload') = 'OBJECT' AND json_type(v, '$.schema') = 'OBJECT'
    AND topic LIKE 'cdcsrv.public.%'
), n AS (SELECT count(*) AS n FROM d)
SELECT _index, _id, 1.0::DOUBLE AS _score, least(n, 10000)::BIGINT AS total, CASE WHEN n > 10000 THEN 'gte' ELSE 'eq' END AS relation
FROM (SELECT * FROM d ORDER BY _id LIMIT 10), n
