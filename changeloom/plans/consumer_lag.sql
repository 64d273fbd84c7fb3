-- Consumer-group lag per namespace, group, topic and partition at each instant: end offset minus committed offset.
WITH g AS (
  SELECT k, TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k AS t
  FROM range(0, (SELECT CAST(floor(epoch(timezone('UTC', max(ts)) - TIMESTAMP '2026-04-06 00:00:00') / 30) AS BIGINT) + 1
                 FROM metric_samples)) r(k)
),
se AS (SELECT name, labels, timezone('UTC', ts) AS ts, value FROM metric_samples WHERE name = 'kafka_topic_partition_current_offset' AND TRUE),
ve AS (
  SELECT s.name, s.labels, g.k, g.t, arg_max(s.value, s.ts) AS value
  FROM se s JOIN g ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t GROUP BY ALL
  HAVING NOT isnan(arg_max(s.value, s.ts))
),
sg AS (SELECT name, labels, timezone('UTC', ts) AS ts, value FROM metric_samples WHERE name = 'kafka_consumergroup_current_offset' AND TRUE),
vg AS (
  SELECT s.name, s.labels, g.k, g.t, arg_max(s.value, s.ts) AS value
  FROM sg s JOIN g ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t GROUP BY ALL
  HAVING NOT isnan(arg_max(s.value, s.ts))
),
e AS (
  SELECT replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)__meta_kubernetes_namespace="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\') AS namespace, replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)topic="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\') AS topic, replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)partition="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\') AS "partition", k,
         max(value) AS end_offset
  FROM ve GROUP BY ALL
),
c AS (
  SELECT replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)__meta_kubernetes_namespace="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\') AS namespace, replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)consumergroup="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\') AS consumergroup, replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)topic="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\') AS topic,
         replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)partition="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\') AS "partition", k, t, max(value) AS committed
  FROM vg GROUP BY ALL
)
SELECT c.namespace, c.consumergroup, c.topic, c."partition", c.t AS eval_ts, e.end_offset - c.committed AS lag
FROM c JOIN e ON c.namespace = e.namespace AND c.topic = e.topic AND c."partition" = e."partition" AND c.k = e.k
