-- Raw attribute paths split into domain, ordered key properties and attribute.
WITH p AS (
  SELECT pod, ts, value, path, regexp_matches(path, '^([^<]*)<(.*?)><>(.*)$') AS shaped,
         string_split(regexp_extract(path, '^([^<]*)<(.*?)><>(.*)$', 2), ', ') AS props
  FROM jmx_attributes
), q AS (SELECT *, shaped AND list_bool_and(list_transform(props, lambda x: strpos(x, '=') > 0)) AS ok FROM p)
SELECT pod, timezone('UTC', ts) AS ts,
  CASE WHEN ok THEN regexp_extract(path, '^([^<]*)<(.*?)><>(.*)$', 1) END AS domain,
  CASE WHEN ok THEN props END AS properties,
  CASE WHEN ok THEN regexp_extract(path, '^([^<]*)<(.*?)><>(.*)$', 3) END AS attribute,
  value
FROM q
