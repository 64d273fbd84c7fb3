-- Alert states of the under-replicated-partitions condition: pending, firing after 10 s, resolved once after.
WITH g AS (
  SELECT k, TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k AS t
  FROM range(0, (SELECT CAST(floor(epoch(timezone('UTC', max(ts)) - TIMESTAMP '2026-04-06 00:00:00') / 30) AS BIGINT) + 1 FROM metric_samples)) r(k)
), s AS (
  SELECT name, labels, timezone('UTC', ts) AS ts, value FROM metric_samples
  WHERE name = 'kafka_server_replicamanager_underreplicatedpartitions'
), l AS (
  SELECT s.name, s.labels, g.k, arg_max(s.value, s.ts) AS value
  FROM s JOIN g ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t GROUP BY ALL
), hits AS (SELECT name || '{' || labels || '}' AS series, k, value FROM l WHERE value > 0 AND NOT isnan(value)),
runs AS (SELECT *, k - row_number() OVER (PARTITION BY series ORDER BY k) AS grp FROM hits),
spans AS (SELECT *, min(k) OVER (PARTITION BY series, grp) AS s0, max(k) OVER (PARTITION BY series, grp) AS s1 FROM runs),
states AS (
  SELECT series, k, CASE WHEN (k - s0) * 30 >= 10 THEN 'firing' ELSE 'pending' END AS state, s0, value FROM spans
  UNION ALL
  SELECT DISTINCT series, s1 + 1, 'resolved', s0, CAST(NULL AS DOUBLE) FROM spans
  WHERE (s1 - s0) * 30 >= 10 AND s1 + 1 <= (SELECT max(k) FROM g)
)
SELECT series, TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k AS eval_ts, state,
       TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * s0 AS active_since, value
FROM states
