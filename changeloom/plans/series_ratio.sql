-- Free-disk percentage per broker volume at each instant: available * 100 / capacity, equal label sets paired.
WITH g AS (
  SELECT k, TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k AS t
  FROM range(0, (SELECT CAST(floor(epoch(timezone('UTC', max(ts)) - TIMESTAMP '2026-04-06 00:00:00') / 30) AS BIGINT) + 1
                 FROM metric_samples)) r(k)
),
sa AS (SELECT name, labels, timezone('UTC', ts) AS ts, value FROM metric_samples WHERE name = 'kubelet_volume_stats_available_bytes' AND regexp_full_match(replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)persistentvolumeclaim="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\'), 'data(-[0-9]+)?-(.+)-kafka-[0-9]+')),
a AS (
  SELECT s.name, s.labels, g.k, g.t, arg_max(s.value, s.ts) AS value
  FROM sa s JOIN g ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t GROUP BY ALL
  HAVING NOT isnan(arg_max(s.value, s.ts))
),
sc AS (SELECT name, labels, timezone('UTC', ts) AS ts, value FROM metric_samples WHERE name = 'kubelet_volume_stats_capacity_bytes' AND regexp_full_match(replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)persistentvolumeclaim="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\'), 'data(-[0-9]+)?-(.+)-kafka-[0-9]+')),
c AS (
  SELECT s.name, s.labels, g.k, g.t, arg_max(s.value, s.ts) AS value
  FROM sc s JOIN g ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t GROUP BY ALL
  HAVING NOT isnan(arg_max(s.value, s.ts))
)
SELECT a.labels AS labels_text, a.t AS eval_ts, a.value * 100 / c.value AS value
FROM a JOIN c ON a.labels = c.labels AND a.k = c.k
WHERE c.value <> 0
