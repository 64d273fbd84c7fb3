-- End-offset changes per topic partition between adjacent samples both inside the trailing ten minutes.
WITH g AS (
  SELECT k, TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k AS t
  FROM range(0, (SELECT CAST(floor(epoch(timezone('UTC', max(ts)) - TIMESTAMP '2026-04-06 00:00:00') / 30) AS BIGINT) + 1
                 FROM metric_samples)) r(k)
),
s AS (
  SELECT name, labels, timezone('UTC', ts) AS ts, max(value) AS value FROM metric_samples
  WHERE name = 'kafka_topic_partition_current_offset' AND NOT isnan(value) AND replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)topic="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\') <> '__consumer_offsets'
  GROUP BY ALL
),
w AS (
  SELECT s.name, s.labels, g.k, g.t, s.ts, s.value FROM s JOIN g ON s.ts > g.t - INTERVAL 10 MINUTE AND s.ts <= g.t
),
p AS (SELECT *, lag(value) OVER (PARTITION BY name, labels, k ORDER BY ts) AS prev FROM w)
SELECT name || '{' || labels || '}' AS series, t AS eval_ts,
       sum(CASE WHEN prev IS NOT NULL AND prev <> value THEN 1 ELSE 0 END)::BIGINT AS value
FROM p GROUP BY name, labels, t
