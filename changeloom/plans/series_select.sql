-- Broker container last-seen samples outside openshift namespaces; regexes match whole values.
SELECT name || '{' || labels || '}' AS series, timezone('UTC', ts) AS ts, value FROM metric_samples
WHERE name = 'container_last_seen'
  AND replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)container="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\') = 'kafka'
  AND regexp_full_match(replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)pod="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\'), '.+-kafka-[0-9]+')
  AND NOT regexp_full_match(replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)namespace="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\'), 'openshift-.+')
