-- Latest value of every series at each 30 s instant within a five-minute lookback; a NaN latest sample means absent.
WITH g AS (
  SELECT TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k AS t
  FROM range(0, (SELECT CAST(floor(epoch(timezone('UTC', max(ts)) - TIMESTAMP '2026-04-06 00:00:00') / 30) AS BIGINT) + 1 FROM metric_samples)) r(k)
), s AS (SELECT name, labels, timezone('UTC', ts) AS ts, value FROM metric_samples),
l AS (
  SELECT s.name, s.labels, g.t, arg_max(s.value, s.ts) AS value
  FROM s JOIN g ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t
  GROUP BY ALL
)
SELECT name || '{' || labels || '}' AS series, t AS eval_ts, value FROM l WHERE NOT isnan(value)
