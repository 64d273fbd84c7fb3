-- Growth of each counter series per five minutes; a smaller value means a restart from 0.
WITH s AS (
  SELECT DISTINCT name || '{' || labels || '}' AS series, timezone('UTC', ts) AS ts, value FROM metric_samples
  WHERE ends_with(name, '_total') AND CAST(value AS VARCHAR) <> 'nan'
), p AS (SELECT *, lag(value) OVER (PARTITION BY series ORDER BY ts) AS prev FROM s)
SELECT series, time_bucket(INTERVAL 5 MINUTE, ts) AS slot_start,
       sum(CASE WHEN value < prev THEN value ELSE value - prev END) AS increase,
       count(*) FILTER (WHERE value < prev) AS restarts
FROM p WHERE prev IS NOT NULL GROUP BY ALL
