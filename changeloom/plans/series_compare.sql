-- Instants where broker container series seen in five minutes exceed twice the series present now.
WITH g AS (
  SELECT k, TIMESTAMP '2026-04-06 00:00:00' + INTERVAL 30 SECOND * k AS t
  FROM range(0, (SELECT CAST(floor(epoch(timezone('UTC', max(ts)) - TIMESTAMP '2026-04-06 00:00:00') / 30) AS BIGINT) + 1
                 FROM metric_samples)) r(k)
),
s AS (SELECT name, labels, timezone('UTC', ts) AS ts, value FROM metric_samples WHERE name = 'container_last_seen' AND replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)container="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\') = 'kafka'),
seen AS (
  SELECT g.k, g.t, count(DISTINCT s.labels) AS seen FROM s JOIN g ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t
  WHERE NOT isnan(s.value) GROUP BY ALL
),
l AS (
  SELECT s.labels, g.k, arg_max(s.value, s.ts) AS value FROM s JOIN g ON s.ts > g.t - INTERVAL 5 MINUTE AND s.ts <= g.t
  WHERE regexp_full_match(replace(replace(replace(replace(regexp_extract(s.labels, '(?:^|,)pod="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\'), '.+-kafka-[0-9]+') GROUP BY ALL
),
now AS (SELECT k, count(*) AS now FROM l WHERE NOT isnan(value) GROUP BY k)
SELECT seen.t AS eval_ts, seen::BIGINT AS seen, now::BIGINT AS now FROM seen JOIN now USING (k)
WHERE seen > 2 * now
