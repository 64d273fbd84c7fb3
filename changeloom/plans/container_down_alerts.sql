-- Container-family down alerts: no series present, held for three minutes (one for the operator).
WITH g AS (
  SELECT k, TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k AS t
  FROM range(0, (SELECT CAST(floor(epoch(timezone('UTC', max(ts)) - TIMESTAMP '2026-04-06 00:00:00') / 30) AS BIGINT) + 1
                 FROM metric_samples)) r(k)
),
d0v_s AS (SELECT name, labels, timezone('UTC', ts) AS ts, value FROM metric_samples
          WHERE name = 'container_last_seen' AND replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)container="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\') = 'kafka' AND regexp_full_match(replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)pod="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\'), '.+-kafka-[0-9]+') ),
d0v AS (
  SELECT s.name, s.labels, g.k, g.t, arg_max(s.value, s.ts) AS value
  FROM d0v_s s JOIN g ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t GROUP BY ALL HAVING NOT isnan(arg_max(s.value, s.ts))
),
d0h AS (SELECT 'KafkaBrokerContainersDown' AS rule, g.k, 1.0::DOUBLE AS value FROM g WHERE g.k NOT IN (SELECT k FROM d0v)),
d0_r AS (SELECT *, k - row_number() OVER (PARTITION BY rule ORDER BY k) AS grp FROM d0h),
d0_p AS (SELECT *, min(k) OVER (PARTITION BY rule, grp) AS s0, max(k) OVER (PARTITION BY rule, grp) AS s1 FROM d0_r),
d0 AS (
  SELECT rule, k, CASE WHEN (k - s0) * 30 >= 180 THEN 'firing' ELSE 'pending' END AS state, s0, value FROM d0_p
  UNION ALL
  SELECT DISTINCT rule, s1 + 1, 'resolved', s0, CAST(NULL AS DOUBLE) FROM d0_p
  WHERE (s1 - s0) * 30 >= 180 AND s1 + 1 <= (SELECT max(k) FROM g)
),
d1v_s AS (SELECT name, labels, timezone('UTC', ts) AS ts, value FROM metric_samples
          WHERE name = 'container_last_seen' AND replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)container="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\') = 'zookeeper' AND regexp_full_match(replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)pod="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\'), '.+-zookeeper-[0-9]+') ),
d1v AS (
  SELECT s.name, s.labels, g.k, g.t, arg_max(s.value, s.ts) AS value
  FROM d1v_s s JOIN g ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t GROUP BY ALL HAVING NOT isnan(arg_max(s.value, s.ts))
),
d1h AS (SELECT 'ZookeeperContainersDown' AS rule, g.k, 1.0::DOUBLE AS value FROM g WHERE g.k NOT IN (SELECT k FROM d1v)),
d1_r AS (SELECT *, k - row_number() OVER (PARTITION BY rule ORDER BY k) AS grp FROM d1h),
d1_p AS (SELECT *, min(k) OVER (PARTITION BY rule, grp) AS s0, max(k) OVER (PARTITION BY rule, grp) AS s1 FROM d1_r),
d1 AS (
  SELECT rule, k, CASE WHEN (k - s0) * 30 >= 180 THEN 'firing' ELSE 'pending' END AS state, s0, value FROM d1_p
  UNION ALL
  SELECT DISTINCT rule, s1 + 1, 'resolved', s0, CAST(NULL AS DOUBLE) FROM d1_p
  WHERE (s1 - s0) * 30 >= 180 AND s1 + 1 <= (SELECT max(k) FROM g)
),
d2v_s AS (SELECT name, labels, timezone('UTC', ts) AS ts, value FROM metric_samples
          WHERE name = 'container_last_seen' AND replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)container="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\') = 'topic-operator' AND regexp_full_match(replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)pod="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\'), '.+-entity-operator-.+') ),
d2v AS (
  SELECT s.name, s.labels, g.k, g.t, arg_max(s.value, s.ts) AS value
  FROM d2v_s s JOIN g ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t GROUP BY ALL HAVING NOT isnan(arg_max(s.value, s.ts))
),
d2h AS (SELECT 'TopicOperatorContainerDown' AS rule, g.k, 1.0::DOUBLE AS value FROM g WHERE g.k NOT IN (SELECT k FROM d2v)),
d2_r AS (SELECT *, k - row_number() OVER (PARTITION BY rule ORDER BY k) AS grp FROM d2h),
d2_p AS (SELECT *, min(k) OVER (PARTITION BY rule, grp) AS s0, max(k) OVER (PARTITION BY rule, grp) AS s1 FROM d2_r),
d2 AS (
  SELECT rule, k, CASE WHEN (k - s0) * 30 >= 180 THEN 'firing' ELSE 'pending' END AS state, s0, value FROM d2_p
  UNION ALL
  SELECT DISTINCT rule, s1 + 1, 'resolved', s0, CAST(NULL AS DOUBLE) FROM d2_p
  WHERE (s1 - s0) * 30 >= 180 AND s1 + 1 <= (SELECT max(k) FROM g)
),
d3v_s AS (SELECT name, labels, timezone('UTC', ts) AS ts, value FROM metric_samples
          WHERE name = 'container_last_seen' AND replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)container="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\') = 'user-operator' AND regexp_full_match(replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)pod="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\'), '.+-entity-operator-.+') ),
d3v AS (
  SELECT s.name, s.labels, g.k, g.t, arg_max(s.value, s.ts) AS value
  FROM d3v_s s JOIN g ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t GROUP BY ALL HAVING NOT isnan(arg_max(s.value, s.ts))
),
d3h AS (SELECT 'UserOperatorContainerDown' AS rule, g.k, 1.0::DOUBLE AS value FROM g WHERE g.k NOT IN (SELECT k FROM d3v)),
d3_r AS (SELECT *, k - row_number() OVER (PARTITION BY rule ORDER BY k) AS grp FROM d3h),
d3_p AS (SELECT *, min(k) OVER (PARTITION BY rule, grp) AS s0, max(k) OVER (PARTITION BY rule, grp) AS s1 FROM d3_r),
d3 AS (
  SELECT rule, k, CASE WHEN (k - s0) * 30 >= 180 THEN 'firing' ELSE 'pending' END AS state, s0, value FROM d3_p
  UNION ALL
  SELECT DISTINCT rule, s1 + 1, 'resolved', s0, CAST(NULL AS DOUBLE) FROM d3_p
  WHERE (s1 - s0) * 30 >= 180 AND s1 + 1 <= (SELECT max(k) FROM g)
),
d4v_s AS (SELECT name, labels, timezone('UTC', ts) AS ts, value FROM metric_samples
          WHERE name = 'container_last_seen' AND replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)container="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\') = 'tls-sidecar' AND regexp_full_match(replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)pod="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\'), '.+-entity-operator-.+') ),
d4v AS (
  SELECT s.name, s.labels, g.k, g.t, arg_max(s.value, s.ts) AS value
  FROM d4v_s s JOIN g ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t GROUP BY ALL HAVING NOT isnan(arg_max(s.value, s.ts))
),
d4h AS (SELECT 'EntityOperatorTlsSidecarContainerDown' AS rule, g.k, 1.0::DOUBLE AS value FROM g WHERE g.k NOT IN (SELECT k FROM d4v)),
d4_r AS (SELECT *, k - row_number() OVER (PARTITION BY rule ORDER BY k) AS grp FROM d4h),
d4_p AS (SELECT *, min(k) OVER (PARTITION BY rule, grp) AS s0, max(k) OVER (PARTITION BY rule, grp) AS s1 FROM d4_r),
d4 AS (
  SELECT rule, k, CASE WHEN (k - s0) * 30 >= 180 THEN 'firing' ELSE 'pending' END AS state, s0, value FROM d4_p
  UNION ALL
  SELECT DISTINCT rule, s1 + 1, 'resolved', s0, CAST(NULL AS DOUBLE) FROM d4_p
  WHERE (s1 - s0) * 30 >= 180 AND s1 + 1 <= (SELECT max(k) FROM g)
),
d5v_s AS (SELECT name, labels, timezone('UTC', ts) AS ts, value FROM metric_samples
          WHERE name = 'container_last_seen' AND regexp_full_match(replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)container="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\'), '.+-connect') AND regexp_full_match(replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)pod="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\'), '.+-connect-.+') ),
d5v AS (
  SELECT s.name, s.labels, g.k, g.t, arg_max(s.value, s.ts) AS value
  FROM d5v_s s JOIN g ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t GROUP BY ALL HAVING NOT isnan(arg_max(s.value, s.ts))
),
d5h AS (SELECT 'ConnectContainersDown' AS rule, g.k, 1.0::DOUBLE AS value FROM g WHERE g.k NOT IN (SELECT k FROM d5v)),
d5_r AS (SELECT *, k - row_number() OVER (PARTITION BY rule ORDER BY k) AS grp FROM d5h),
d5_p AS (SELECT *, min(k) OVER (PARTITION BY rule, grp) AS s0, max(k) OVER (PARTITION BY rule, grp) AS s1 FROM d5_r),
d5 AS (
  SELECT rule, k, CASE WHEN (k - s0) * 30 >= 180 THEN 'firing' ELSE 'pending' END AS state, s0, value FROM d5_p
  UNION ALL
  SELECT DISTINCT rule, s1 + 1, 'resolved', s0, CAST(NULL AS DOUBLE) FROM d5_p
  WHERE (s1 - s0) * 30 >= 180 AND s1 + 1 <= (SELECT max(k) FROM g)
),
d6v_s AS (SELECT name, labels, timezone('UTC', ts) AS ts, value FROM metric_samples
          WHERE name = 'container_last_seen' AND regexp_full_match(replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)container="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\'), '.+-bridge') AND regexp_full_match(replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)pod="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\'), '.+-bridge-.+') ),
d6v AS (
  SELECT s.name, s.labels, g.k, g.t, arg_max(s.value, s.ts) AS value
  FROM d6v_s s JOIN g ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t GROUP BY ALL HAVING NOT isnan(arg_max(s.value, s.ts))
),
d6h AS (SELECT 'BridgeContainersDown' AS rule, g.k, 1.0::DOUBLE AS value FROM g WHERE g.k NOT IN (SELECT k FROM d6v)),
d6_r AS (SELECT *, k - row_number() OVER (PARTITION BY rule ORDER BY k) AS grp FROM d6h),
d6_p AS (SELECT *, min(k) OVER (PARTITION BY rule, grp) AS s0, max(k) OVER (PARTITION BY rule, grp) AS s1 FROM d6_r),
d6 AS (
  SELECT rule, k, CASE WHEN (k - s0) * 30 >= 180 THEN 'firing' ELSE 'pending' END AS state, s0, value FROM d6_p
  UNION ALL
  SELECT DISTINCT rule, s1 + 1, 'resolved', s0, CAST(NULL AS DOUBLE) FROM d6_p
  WHERE (s1 - s0) * 30 >= 180 AND s1 + 1 <= (SELECT max(k) FROM g)
),
d7v_s AS (SELECT name, labels, timezone('UTC', ts) AS ts, value FROM metric_samples
          WHERE name = 'container_last_seen' AND regexp_full_match(replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)container="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\'), '.+-mirror-maker') AND regexp_full_match(replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)pod="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\'), '.+-mirror-maker-.+') ),
d7v AS (
  SELECT s.name, s.labels, g.k, g.t, arg_max(s.value, s.ts) AS value
  FROM d7v_s s JOIN g ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t GROUP BY ALL HAVING NOT isnan(arg_max(s.value, s.ts))
),
d7h AS (SELECT 'MirrorMakerContainerDown' AS rule, g.k, 1.0::DOUBLE AS value FROM g WHERE g.k NOT IN (SELECT k FROM d7v)),
d7_r AS (SELECT *, k - row_number() OVER (PARTITION BY rule ORDER BY k) AS grp FROM d7h),
d7_p AS (SELECT *, min(k) OVER (PARTITION BY rule, grp) AS s0, max(k) OVER (PARTITION BY rule, grp) AS s1 FROM d7_r),
d7 AS (
  SELECT rule, k, CASE WHEN (k - s0) * 30 >= 180 THEN 'firing' ELSE 'pending' END AS state, s0, value FROM d7_p
  UNION ALL
  SELECT DISTINCT rule, s1 + 1, 'resolved', s0, CAST(NULL AS DOUBLE) FROM d7_p
  WHERE (s1 - s0) * 30 >= 180 AND s1 + 1 <= (SELECT max(k) FROM g)
),
d8v_s AS (SELECT name, labels, timezone('UTC', ts) AS ts, value FROM metric_samples
          WHERE name = 'container_last_seen' AND replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)container="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\') = 'strimzi-cluster-operator' ),
d8v AS (
  SELECT s.name, s.labels, g.k, g.t, arg_max(s.value, s.ts) AS value
  FROM d8v_s s JOIN g ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t GROUP BY ALL HAVING NOT isnan(arg_max(s.value, s.ts))
),
d8h AS (SELECT 'ClusterOperatorContainerDown' AS rule, g.k, 1.0::DOUBLE AS value FROM g WHERE g.k NOT IN (SELECT k FROM d8v)),
d8_r AS (SELECT *, k - row_number() OVER (PARTITION BY rule ORDER BY k) AS grp FROM d8h),
d8_p AS (SELECT *, min(k) OVER (PARTITION BY rule, grp) AS s0, max(k) OVER (PARTITION BY rule, grp) AS s1 FROM d8_r),
d8 AS (
  SELECT rule, k, CASE WHEN (k - s0) * 30 >= 60 THEN 'firing' ELSE 'pending' END AS state, s0, value FROM d8_p
  UNION ALL
  SELECT DISTINCT rule, s1 + 1, 'resolved', s0, CAST(NULL AS DOUBLE) FROM d8_p
  WHERE (s1 - s0) * 30 >= 60 AND s1 + 1 <= (SELECT max(k) FROM g)
)
SELECT rule, TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k AS eval_ts, state FROM d0
UNION ALL
SELECT rule, TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k AS eval_ts, state FROM d1
UNION ALL
SELECT rule, TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k AS eval_ts, state FROM d2
UNION ALL
SELECT rule, TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k AS eval_ts, state FROM d3
UNION ALL
SELECT rule, TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k AS eval_ts, state FROM d4
UNION ALL
SELECT rule, TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k AS eval_ts, state FROM d5
UNION ALL
SELECT rule, TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k AS eval_ts, state FROM d6
UNION ALL
SELECT rule, TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k AS eval_ts, state FROM d7
UNION ALL
SELECT rule, TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k AS eval_ts, state FROM d8
