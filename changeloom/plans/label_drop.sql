-- Samples left after the node scrape's drop rules; only job kubernetes-cadvisor is subject to them.
SELECT name, labels AS labels_text, timezone('UTC', ts) AS ts, value FROM metric_samples
WHERE NOT (replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)job="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\') = 'kubernetes-cadvisor' AND (
  replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)container="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\') = 'POD' OR replace(replace(replace(replace(regexp_extract(labels, '(?:^|,)container="((?:[^"\\]|\\.)*)"', 1), '\\', chr(0)), '\"', '"'), '\n', chr(10)), chr(0), '\') = ''
  OR regexp_full_match(name, 'container_(network_tcp_usage_total|tasks_state|memory_failures_total|network_udp_usage_total)')))
