-- Customer change messages decoded into the union of their embedded after-row schemas.
WITH r AS (
  SELECT "partition", "offset", try(decode("value")) AS v FROM change_records
  WHERE topic = 'cdcsrv.public.person_churn_history' AND "value" IS NOT NULL
), p AS (
  SELECT "partition", "offset", json_extract(v, '$.payload') AS p FROM r
  WHERE v IS NOT NULL AND json_valid(v) AND json_type(v, '$.payload') = 'OBJECT'
)
SELECT "partition", "offset", json_extract_string(p, '$.op') AS op,
  CAST(json_extract(p, '$.source.ts_ms') AS BIGINT) AS source_ts_ms,
  CAST(json_extract(p, '$.source.lsn') AS BIGINT) AS source_lsn,
  json_extract_string(p, '$.source.snapshot') AS snapshot,
  json_extract_string(p, '$.after.customerid') AS customerid,
  json_extract_string(p, '$.after.gender') AS gender,
  CAST(json_extract(p, '$.after.seniorcitizen') AS INTEGER) AS seniorcitizen,
  json_extract_string(p, '$.after.partner') AS partner,
  json_extract_string(p, '$.after.dependents') AS dependents,
  CAST(json_extract(p, '$.after.tenure') AS INTEGER) AS tenure,
  json_extract_string(p, '$.after.phoneservice') AS phoneservice,
  json_extract_string(p, '$.after.multiplelines') AS multiplelines,
  json_extract_string(p, '$.after.internetservice') AS internetservice,
  json_extract_string(p, '$.after.onlinesecurity') AS onlinesecurity,
  json_extract_string(p, '$.after.onlinebackup') AS onlinebackup,
  json_extract_string(p, '$.after.deviceprotection') AS deviceprotection,
  json_extract_string(p, '$.after.techsupport') AS techsupport,
  json_extract_string(p, '$.after.streamingtv') AS streamingtv,
  json_extract_string(p, '$.after.streamingmovies') AS streamingmovies,
  json_extract_string(p, '$.after.contract') AS contract,
  json_extract_string(p, '$.after.paperlessbilling') AS paperlessbilling,
  json_extract_string(p, '$.after.paymentmethod') AS paymentmethod,
  CAST(json_extract(p, '$.after.monthlycharges') AS INTEGER) AS monthlycharges,
  CAST(json_extract(p, '$.after.totalcharges') AS INTEGER) AS totalcharges,
  json_extract_string(p, '$.after.churn') AS churn,
  json_extract_string(p, '$.after.loyaltytier') AS loyaltytier
FROM p
