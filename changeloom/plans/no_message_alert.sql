-- Topic partitions whose end offset did not change in ten minutes, held for 10 s.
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
w AS (SELECT s.name, s.labels, g.k, s.ts, s.value FROM s JOIN g ON s.ts > g.t - INTERVAL 10 MINUTE AND s.ts <= g.t),
p AS (SELECT *, lag(value) OVER (PARTITION BY name, labels, k ORDER BY ts) AS prev FROM w),
c AS (
  SELECT name || '{' || labels || '}' AS series, labels, k, sum(CASE WHEN prev IS NOT NULL AND prev <> value THEN 1 ELSE 0 END) AS changes
  FROM p GROUP BY name, labels, k
),
h AS (SELECT series, labels, k, CAST(changes AS DOUBLE) AS value FROM c WHERE changes = 0),
st_r AS (SELECT *, k - row_number() OVER (PARTITION BY series, labels ORDER BY k) AS grp FROM h),
st_p AS (SELECT *, min(k) OVER (PARTITION BY series, labels, grp) AS s0, max(k) OVER (PARTITION BY series, labels, grp) AS s1 FROM st_r),
st AS (
  SELECT series, labels, k, CASE WHEN (k - s0) * 30 >= 10 THEN 'firing' ELSE 'pending' END AS state, s0, value FROM st_p
  UNION ALL
  SELECT DISTINCT series, labels, s1 + 1, 'resolved', s0, CAST(NULL AS DOUBLE) FROM st_p
  WHERE (s1 - s0) * 30 >= 10 AND s1 + 1 <= (SELECT max(k) FROM g)
)
SELECT series, replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)topic="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\') AS topic, replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)partition="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\') AS "partition", TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k AS eval_ts, state FROM st
