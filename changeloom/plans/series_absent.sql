-- Instants at which no broker container series is present: value 1, labelled container kafka.
WITH g AS (
  SELECT TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k AS t
  FROM range(0, (SELECT CAST(floor(epoch(timezone('UTC', max(ts)) - TIMESTAMP '2026-04-06 00:00:00') / 30) AS BIGINT) + 1 FROM metric_samples)) r(k)
), s AS (
  SELECT name, labels, timezone('UTC', ts) AS ts, value FROM metric_samples
  WHERE name = 'container_last_seen' AND replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)container="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\') = 'kafka' AND regexp_full_match(replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)pod="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\'), '.+-kafka-[0-9]+')
), l AS (
  SELECT s.name, s.labels, g.t, arg_max(s.value, s.ts) AS value
  FROM s JOIN g ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t GROUP BY ALL
), present AS (SELECT DISTINCT t FROM l WHERE NOT isnan(value))
SELECT g.t AS eval_ts, 'kafka' AS container, 1.0::DOUBLE AS value FROM g WHERE g.t NOT IN (SELECT t FROM present)
