-- Gauge alerts of brokers, coordination service and bridge over fixed bounds.
WITH g AS (
  SELECT k, TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k AS t
  FROM range(0, (SELECT CAST(floor(epoch(timezone('UTC', max(ts)) - TIMESTAMP '2026-04-06 00:00:00') / 30) AS BIGINT) + 1
                 FROM metric_samples)) r(k)
),
r0v_s AS (SELECT name, labels, timezone('UTC', ts) AS ts, value FROM metric_samples
          WHERE name = 'kafka_server_replicamanager_underreplicatedpartitions'),
r0v AS (
  SELECT s.name, s.labels, g.k, g.t, arg_max(s.value, s.ts) AS value
  FROM r0v_s s JOIN g ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t GROUP BY ALL 
),
r0h AS (SELECT name || '{' || labels || '}' AS series, k, value FROM r0v WHERE value > 0 AND NOT isnan(value)),
r0_r AS (SELECT *, k - row_number() OVER (PARTITION BY series ORDER BY k) AS grp FROM r0h),
r0_p AS (SELECT *, min(k) OVER (PARTITION BY series, grp) AS s0, max(k) OVER (PARTITION BY series, grp) AS s1 FROM r0_r),
r0 AS (
  SELECT series, k, CASE WHEN (k - s0) * 30 >= 10 THEN 'firing' ELSE 'pending' END AS state, s0, value FROM r0_p
  UNION ALL
  SELECT DISTINCT series, s1 + 1, 'resolved', s0, CAST(NULL AS DOUBLE) FROM r0_p
  WHERE (s1 - s0) * 30 >= 10 AND s1 + 1 <= (SELECT max(k) FROM g)
),
r1v_s AS (SELECT name, labels, timezone('UTC', ts) AS ts, value FROM metric_samples
          WHERE name = 'kafka_server_replicamanager_underminisrpartitioncount'),
r1v AS (
  SELECT s.name, s.labels, g.k, g.t, arg_max(s.value, s.ts) AS value
  FROM r1v_s s JOIN g ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t GROUP BY ALL 
),
r1h AS (SELECT name || '{' || labels || '}' AS series, k, value FROM r1v WHERE value > 0 AND NOT isnan(value)),
r1_r AS (SELECT *, k - row_number() OVER (PARTITION BY series ORDER BY k) AS grp FROM r1h),
r1_p AS (SELECT *, min(k) OVER (PARTITION BY series, grp) AS s0, max(k) OVER (PARTITION BY series, grp) AS s1 FROM r1_r),
r1 AS (
  SELECT series, k, CASE WHEN (k - s0) * 30 >= 10 THEN 'firing' ELSE 'pending' END AS state, s0, value FROM r1_p
  UNION ALL
  SELECT DISTINCT series, s1 + 1, 'resolved', s0, CAST(NULL AS DOUBLE) FROM r1_p
  WHERE (s1 - s0) * 30 >= 10 AND s1 + 1 <= (SELECT max(k) FROM g)
),
r2v_s AS (SELECT name, labels, timezone('UTC', ts) AS ts, value FROM metric_samples
          WHERE name = 'kafka_log_logmanager_offlinelogdirectorycount'),
r2v AS (
  SELECT s.name, s.labels, g.k, g.t, arg_max(s.value, s.ts) AS value
  FROM r2v_s s JOIN g ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t GROUP BY ALL 
),
r2h AS (SELECT name || '{' || labels || '}' AS series, k, value FROM r2v WHERE value > 0 AND NOT isnan(value)),
r2_r AS (SELECT *, k - row_number() OVER (PARTITION BY series ORDER BY k) AS grp FROM r2h),
r2_p AS (SELECT *, min(k) OVER (PARTITION BY series, grp) AS s0, max(k) OVER (PARTITION BY series, grp) AS s1 FROM r2_r),
r2 AS (
  SELECT series, k, CASE WHEN (k - s0) * 30 >= 10 THEN 'firing' ELSE 'pending' END AS state, s0, value FROM r2_p
  UNION ALL
  SELECT DISTINCT series, s1 + 1, 'resolved', s0, CAST(NULL AS DOUBLE) FROM r2_p
  WHERE (s1 - s0) * 30 >= 10 AND s1 + 1 <= (SELECT max(k) FROM g)
),
r3v_s AS (SELECT name, labels, timezone('UTC', ts) AS ts, value FROM metric_samples
          WHERE name = 'zookeeper_avgrequestlatency'),
r3v AS (
  SELECT s.name, s.labels, g.k, g.t, arg_max(s.value, s.ts) AS value
  FROM r3v_s s JOIN g ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t GROUP BY ALL 
),
r3h AS (SELECT name || '{' || labels || '}' AS series, k, value FROM r3v WHERE value > 10 AND NOT isnan(value)),
r3_r AS (SELECT *, k - row_number() OVER (PARTITION BY series ORDER BY k) AS grp FROM r3h),
r3_p AS (SELECT *, min(k) OVER (PARTITION BY series, grp) AS s0, max(k) OVER (PARTITION BY series, grp) AS s1 FROM r3_r),
r3 AS (
  SELECT series, k, CASE WHEN (k - s0) * 30 >= 10 THEN 'firing' ELSE 'pending' END AS state, s0, value FROM r3_p
  UNION ALL
  SELECT DISTINCT series, s1 + 1, 'resolved', s0, CAST(NULL AS DOUBLE) FROM r3_p
  WHERE (s1 - s0) * 30 >= 10 AND s1 + 1 <= (SELECT max(k) FROM g)
),
r4v_s AS (SELECT name, labels, timezone('UTC', ts) AS ts, value FROM metric_samples
          WHERE name = 'zookeeper_outstandingrequests'),
r4v AS (
  SELECT s.name, s.labels, g.k, g.t, arg_max(s.value, s.ts) AS value
  FROM r4v_s s JOIN g ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t GROUP BY ALL 
),
r4h AS (SELECT name || '{' || labels || '}' AS series, k, value FROM r4v WHERE value > 10 AND NOT isnan(value)),
r4_r AS (SELECT *, k - row_number() OVER (PARTITION BY series ORDER BY k) AS grp FROM r4h),
r4_p AS (SELECT *, min(k) OVER (PARTITION BY series, grp) AS s0, max(k) OVER (PARTITION BY series, grp) AS s1 FROM r4_r),
r4 AS (
  SELECT series, k, CASE WHEN (k - s0) * 30 >= 10 THEN 'firing' ELSE 'pending' END AS state, s0, value FROM r4_p
  UNION ALL
  SELECT DISTINCT series, s1 + 1, 'resolved', s0, CAST(NULL AS DOUBLE) FROM r4_p
  WHERE (s1 - s0) * 30 >= 10 AND s1 + 1 <= (SELECT max(k) FROM g)
),
r5v_s AS (SELECT name, labels, timezone('UTC', ts) AS ts, value FROM metric_samples
          WHERE name = 'strimzi_bridge_kafka_producer_request_latency_avg'),
r5v AS (
  SELECT s.name, s.labels, g.k, g.t, arg_max(s.value, s.ts) AS value
  FROM r5v_s s JOIN g ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t GROUP BY ALL 
),
r5h AS (SELECT name || '{' || labels || '}' AS series, k, value FROM r5v WHERE value > 10 AND NOT isnan(value)),
r5_r AS (SELECT *, k - row_number() OVER (PARTITION BY series ORDER BY k) AS grp FROM r5h),
r5_p AS (SELECT *, min(k) OVER (PARTITION BY series, grp) AS s0, max(k) OVER (PARTITION BY series, grp) AS s1 FROM r5_r),
r5 AS (
  SELECT series, k, CASE WHEN (k - s0) * 30 >= 10 THEN 'firing' ELSE 'pending' END AS state, s0, value FROM r5_p
  UNION ALL
  SELECT DISTINCT series, s1 + 1, 'resolved', s0, CAST(NULL AS DOUBLE) FROM r5_p
  WHERE (s1 - s0) * 30 >= 10 AND s1 + 1 <= (SELECT max(k) FROM g)
),
r6v_s AS (SELECT name, labels, timezone('UTC', ts) AS ts, value FROM metric_samples
          WHERE name = 'strimzi_bridge_kafka_consumer_fetch_latency_avg'),
r6v AS (
  SELECT s.name, s.labels, g.k, g.t, arg_max(s.value, s.ts) AS value
  FROM r6v_s s JOIN g ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t GROUP BY ALL 
),
r6h AS (SELECT name || '{' || labels || '}' AS series, k, value FROM r6v WHERE value > 500 AND NOT isnan(value)),
r6_r AS (SELECT *, k - row_number() OVER (PARTITION BY series ORDER BY k) AS grp FROM r6h),
r6_p AS (SELECT *, min(k) OVER (PARTITION BY series, grp) AS s0, max(k) OVER (PARTITION BY series, grp) AS s1 FROM r6_r),
r6 AS (
  SELECT series, k, CASE WHEN (k - s0) * 30 >= 10 THEN 'firing' ELSE 'pending' END AS state, s0, value FROM r6_p
  UNION ALL
  SELECT DISTINCT series, s1 + 1, 'resolved', s0, CAST(NULL AS DOUBLE) FROM r6_p
  WHERE (s1 - s0) * 30 >= 10 AND s1 + 1 <= (SELECT max(k) FROM g)
),
r7v_s AS (SELECT name, labels, timezone('UTC', ts) AS ts, value FROM metric_samples
          WHERE name = 'strimzi_bridge_kafka_consumer_commit_latency_avg'),
r7v AS (
  SELECT s.name, s.labels, g.k, g.t, arg_max(s.value, s.ts) AS value
  FROM r7v_s s JOIN g ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t GROUP BY ALL 
),
r7h AS (SELECT name || '{' || labels || '}' AS series, k, value FROM r7v WHERE value > 200 AND NOT isnan(value)),
r7_r AS (SELECT *, k - row_number() OVER (PARTITION BY series ORDER BY k) AS grp FROM r7h),
r7_p AS (SELECT *, min(k) OVER (PARTITION BY series, grp) AS s0, max(k) OVER (PARTITION BY series, grp) AS s1 FROM r7_r),
r7 AS (
  SELECT series, k, CASE WHEN (k - s0) * 30 >= 10 THEN 'firing' ELSE 'pending' END AS state, s0, value FROM r7_p
  UNION ALL
  SELECT DISTINCT series, s1 + 1, 'resolved', s0, CAST(NULL AS DOUBLE) FROM r7_p
  WHERE (s1 - s0) * 30 >= 10 AND s1 + 1 <= (SELECT max(k) FROM g)
),
r8v_s AS (SELECT name, labels, timezone('UTC', ts) AS ts, value FROM metric_samples
          WHERE name = 'kafka_topic_partition_under_replicated_partition'),
r8v AS (
  SELECT s.name, s.labels, g.k, g.t, arg_max(s.value, s.ts) AS value
  FROM r8v_s s JOIN g ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t GROUP BY ALL 
),
r8h AS (SELECT name || '{' || labels || '}' AS series, k, value FROM r8v WHERE value > 0 AND NOT isnan(value)),
r8_r AS (SELECT *, k - row_number() OVER (PARTITION BY series ORDER BY k) AS grp FROM r8h),
r8_p AS (SELECT *, min(k) OVER (PARTITION BY series, grp) AS s0, max(k) OVER (PARTITION BY series, grp) AS s1 FROM r8_r),
r8 AS (
  SELECT series, k, CASE WHEN (k - s0) * 30 >= 10 THEN 'firing' ELSE 'pending' END AS state, s0, value FROM r8_p
  UNION ALL
  SELECT DISTINCT series, s1 + 1, 'resolved', s0, CAST(NULL AS DOUBLE) FROM r8_p
  WHERE (s1 - s0) * 30 >= 10 AND s1 + 1 <= (SELECT max(k) FROM g)
),
r9v_s AS (SELECT name, labels, timezone('UTC', ts) AS ts, value FROM metric_samples
          WHERE name = 'strimzi_bridge_http_server_requestCount_total' AND regexp_full_match(replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)code="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\'), '^4..$') AND regexp_full_match(replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)container="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\'), '^.+-bridge') AND replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)path="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\') <> '/favicon.ico'),
r9v AS (
  SELECT s.name, s.labels, g.k, g.t, arg_max(s.value, s.ts) AS value
  FROM r9v_s s JOIN g ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t GROUP BY ALL 
),
r9h AS (SELECT name || '{' || labels || '}' AS series, k, value FROM r9v WHERE value > 10 AND NOT isnan(value)),
r9_r AS (SELECT *, k - row_number() OVER (PARTITION BY series ORDER BY k) AS grp FROM r9h),
r9_p AS (SELECT *, min(k) OVER (PARTITION BY series, grp) AS s0, max(k) OVER (PARTITION BY series, grp) AS s1 FROM r9_r),
r9 AS (
  SELECT series, k, CASE WHEN (k - s0) * 30 >= 60 THEN 'firing' ELSE 'pending' END AS state, s0, value FROM r9_p
  UNION ALL
  SELECT DISTINCT series, s1 + 1, 'resolved', s0, CAST(NULL AS DOUBLE) FROM r9_p
  WHERE (s1 - s0) * 30 >= 60 AND s1 + 1 <= (SELECT max(k) FROM g)
),
r10v_s AS (SELECT name, labels, timezone('UTC', ts) AS ts, value FROM metric_samples
          WHERE name = 'strimzi_bridge_http_server_requestCount_total' AND regexp_full_match(replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)code="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\'), '^5..$') AND regexp_full_match(replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)container="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\'), '^.+-bridge')),
r10v AS (
  SELECT s.name, s.labels, g.k, g.t, arg_max(s.value, s.ts) AS value
  FROM r10v_s s JOIN g ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t GROUP BY ALL 
),
r10h AS (SELECT name || '{' || labels || '}' AS series, k, value FROM r10v WHERE value > 10 AND NOT isnan(value)),
r10_r AS (SELECT *, k - row_number() OVER (PARTITION BY series ORDER BY k) AS grp FROM r10h),
r10_p AS (SELECT *, min(k) OVER (PARTITION BY series, grp) AS s0, max(k) OVER (PARTITION BY series, grp) AS s1 FROM r10_r),
r10 AS (
  SELECT series, k, CASE WHEN (k - s0) * 30 >= 60 THEN 'firing' ELSE 'pending' END AS state, s0, value FROM r10_p
  UNION ALL
  SELECT DISTINCT series, s1 + 1, 'resolved', s0, CAST(NULL AS DOUBLE) FROM r10_p
  WHERE (s1 - s0) * 30 >= 60 AND s1 + 1 <= (SELECT max(k) FROM g)
)
SELECT 'UnderReplicatedPartitions' AS rule, series, TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k AS eval_ts, state, value FROM r0
UNION ALL
SELECT 'UnderMinIsrPartitionCount' AS rule, series, TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k AS eval_ts, state, value FROM r1
UNION ALL
SELECT 'OfflineLogDirectoryCount' AS rule, series, TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k AS eval_ts, state, value FROM r2
UNION ALL
SELECT 'AvgRequestLatency' AS rule, series, TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k AS eval_ts, state, value FROM r3
UNION ALL
SELECT 'OutstandingRequests' AS rule, series, TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k AS eval_ts, state, value FROM r4
UNION ALL
SELECT 'AvgProducerLatency' AS rule, series, TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k AS eval_ts, state, value FROM r5
UNION ALL
SELECT 'AvgConsumerFetchLatency' AS rule, series, TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k AS eval_ts, state, value FROM r6
UNION ALL
SELECT 'AvgConsumerCommitLatency' AS rule, series, TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k AS eval_ts, state, value FROM r7
UNION ALL
SELECT 'UnderReplicatedPartition' AS rule, series, TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k AS eval_ts, state, value FROM r8
UNION ALL
SELECT 'Http4xxErrorRate' AS rule, series, TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k AS eval_ts, state, value FROM r9
UNION ALL
SELECT 'Http5xxErrorRate' AS rule, series, TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k AS eval_ts, state, value FROM r10
