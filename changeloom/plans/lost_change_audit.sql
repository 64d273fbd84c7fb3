-- Changes that don't continue the row that the same key's previous change left.
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, decode("key") AS record_key, try(decode("value")) AS v
  FROM change_records WHERE "value" IS NOT NULL
), c AS (
  SELECT topic, record_key, json_extract_string(v, '$.payload.op') AS op,
         CAST(json_extract(v, '$.payload.source.lsn') AS BIGINT) AS lsn,
         make_timestamp(CAST(json_extract(v, '$.payload.source.ts_ms') AS BIGINT) * 1000) AS source_ts,
         json_extract(v, '$.payload.before') AS b, json_extract(v, '$.payload.after') AS a
  FROM r WHERE v IS NOT NULL AND json_valid(v) AND json_type(v, '$.payload') = 'OBJECT'
), s AS (
  SELECT *, lag(CASE WHEN op <> 'd' THEN a END) OVER w AS state, lag(lsn) OVER w AS previous_lsn, lag(source_ts) OVER w AS previous_ts
  FROM c WINDOW w AS (PARTITION BY topic, record_key ORDER BY lsn)
), d AS (
  SELECT *, CASE WHEN op = 'r' THEN a ELSE b END AS named FROM s
), e AS (
  SELECT *, len(list_filter(json_keys(named), lambda k: json_exists(state, '$.' || k)
            AND json_extract(state, '$.' || k) <> json_extract(named, '$.' || k))) > 0 AS differs FROM d
)
SELECT topic, record_key, lsn, op, source_ts, previous_lsn, previous_ts FROM e
WHERE (op IN ('u', 'd') AND (state IS NULL OR differs)) OR (op = 'c' AND state IS NOT NULL)
   OR (op = 'r' AND previous_lsn IS NOT NULL AND (state IS NULL OR differs))
