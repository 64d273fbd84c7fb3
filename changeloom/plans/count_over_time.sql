-- Samples (distinct times, NaN excluded) per broker container series in the trailing five minutes.
WITH g AS (
  SELECT TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k AS t
  FROM range(0, (SELECT CAST(floor(epoch(timezone('UTC', max(ts)) - TIMESTAMP '2026-04-06 00:00:00') / 30) AS BIGINT) + 1 FROM metric_samples)) r(k)
), s AS (
  SELECT DISTINCT name, labels, timezone('UTC', ts) AS ts FROM metric_samples
  WHERE name = 'container_last_seen' AND NOT isnan(value) AND replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)container="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\') = 'kafka'
)
SELECT s.name || '{' || s.labels || '}' AS series, g.t AS eval_ts, count(*)::BIGINT AS value
FROM s JOIN g ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t
GROUP BY ALL
