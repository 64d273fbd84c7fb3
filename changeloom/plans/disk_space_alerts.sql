-- Volume space alerts: broker volumes under 15% free, coordination-service volumes under 5 GiB free, 10 s hold.
WITH g AS (
  SELECT k, TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k AS t
  FROM range(0, (SELECT CAST(floor(epoch(timezone('UTC', max(ts)) - TIMESTAMP '2026-04-06 00:00:00') / 30) AS BIGINT) + 1
                 FROM metric_samples)) r(k)
),
ka_s AS (SELECT name, labels, timezone('UTC', ts) AS ts, value FROM metric_samples
          WHERE name = 'kubelet_volume_stats_available_bytes' AND regexp_full_match(replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)persistentvolumeclaim="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\'), 'data(-[0-9]+)?-(.+)-kafka-[0-9]+') AND NOT isnan(value)),
ka AS (
  SELECT s.name, s.labels, g.k, g.t, arg_max(s.value, s.ts) AS value
  FROM ka_s s JOIN g ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t GROUP BY ALL 
),
kc_s AS (SELECT name, labels, timezone('UTC', ts) AS ts, value FROM metric_samples
          WHERE name = 'kubelet_volume_stats_capacity_bytes' AND regexp_full_match(replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)persistentvolumeclaim="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\'), 'data(-[0-9]+)?-(.+)-kafka-[0-9]+') AND NOT isnan(value)),
kc AS (
  SELECT s.name, s.labels, g.k, g.t, arg_max(s.value, s.ts) AS value
  FROM kc_s s JOIN g ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t GROUP BY ALL 
),
za_s AS (SELECT name, labels, timezone('UTC', ts) AS ts, value FROM metric_samples
          WHERE name = 'kubelet_volume_stats_available_bytes' AND regexp_full_match(replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)persistentvolumeclaim="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\'), 'data-(.+)-zookeeper-[0-9]+') AND NOT isnan(value)),
za AS (
  SELECT s.name, s.labels, g.k, g.t, arg_max(s.value, s.ts) AS value
  FROM za_s s JOIN g ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t GROUP BY ALL 
),
kh AS (
  SELECT ka.labels AS labels, ka.k, ka.value * 100 / kc.value AS value FROM ka JOIN kc ON ka.labels = kc.labels AND ka.k = kc.k
  WHERE kc.value <> 0 AND ka.value * 100 / kc.value < 15
),
zh AS (SELECT labels, k, value FROM za WHERE value < 5368709120),
ks_r AS (SELECT *, k - row_number() OVER (PARTITION BY labels ORDER BY k) AS grp FROM kh),
ks_p AS (SELECT *, min(k) OVER (PARTITION BY labels, grp) AS s0, max(k) OVER (PARTITION BY labels, grp) AS s1 FROM ks_r),
ks AS (
  SELECT labels, k, CASE WHEN (k - s0) * 30 >= 10 THEN 'firing' ELSE 'pending' END AS state, s0, value FROM ks_p
  UNION ALL
  SELECT DISTINCT labels, s1 + 1, 'resolved', s0, CAST(NULL AS DOUBLE) FROM ks_p
  WHERE (s1 - s0) * 30 >= 10 AND s1 + 1 <= (SELECT max(k) FROM g)
),
zs_r AS (SELECT *, k - row_number() OVER (PARTITION BY labels ORDER BY k) AS grp FROM zh),
zs_p AS (SELECT *, min(k) OVER (PARTITION BY labels, grp) AS s0, max(k) OVER (PARTITION BY labels, grp) AS s1 FROM zs_r),
zs AS (
  SELECT labels, k, CASE WHEN (k - s0) * 30 >= 10 THEN 'firing' ELSE 'pending' END AS state, s0, value FROM zs_p
  UNION ALL
  SELECT DISTINCT labels, s1 + 1, 'resolved', s0, CAST(NULL AS DOUBLE) FROM zs_p
  WHERE (s1 - s0) * 30 >= 10 AND s1 + 1 <= (SELECT max(k) FROM g)
)
SELECT 'KafkaRunningOutOfSpace' AS rule, replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)persistentvolumeclaim="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\') AS persistentvolumeclaim, TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k AS eval_ts, state, value FROM ks
UNION ALL
SELECT 'ZookeeperRunningOutOfSpace', replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)persistentvolumeclaim="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\'), TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k, state, value FROM zs
