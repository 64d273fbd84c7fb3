-- Cluster-operator check: the recent-series count when below one, or else 1 where no series is present.
WITH g AS (
  SELECT k, TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k AS t
  FROM range(0, (SELECT CAST(floor(epoch(timezone('UTC', max(ts)) - TIMESTAMP '2026-04-06 00:00:00') / 30) AS BIGINT) + 1
                 FROM metric_samples)) r(k)
),
s AS (SELECT name, labels, timezone('UTC', ts) AS ts, value FROM metric_samples WHERE name = 'container_last_seen' AND replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)container="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\') = 'strimzi-cluster-operator'),
v AS (
  SELECT s.name, s.labels, g.k, g.t, arg_max(s.value, s.ts) AS value
  FROM s s JOIN g ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t GROUP BY ALL
  HAVING NOT isnan(arg_max(s.value, s.ts))
),
lft AS (
  SELECT k, count(*)::DOUBLE AS value FROM v WHERE value > epoch(t) - 90 GROUP BY k HAVING count(*) < 1
),
rgt AS (SELECT g.k, 1.0::DOUBLE AS value FROM g WHERE g.k NOT IN (SELECT k FROM v))
SELECT TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k AS eval_ts, value, 'left' AS side FROM lft
UNION ALL
SELECT TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k, value, 'right' FROM rgt WHERE k NOT IN (SELECT k FROM lft)
