-- Under-replicated-partition samples whose value is above zero (NaN never passes).
SELECT name || '{' || labels || '}' AS series, timezone('UTC', ts) AS ts, value FROM metric_samples
WHERE name = 'kafka_server_replicamanager_underreplicatedpartitions' AND NOT isnan(value) AND value > 0
