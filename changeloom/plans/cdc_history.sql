-- Customer change records in the 25-column history layout.
WITH r AS (
  SELECT try(decode("value")) AS v, "timestamp" FROM change_records
  WHERE topic = 'cdcsrv.public.person_churn_history' AND "value" IS NOT NULL
), p AS (
  SELECT json_extract(v, '$.payload') AS p, "timestamp" FROM r
  WHERE v IS NOT NULL AND json_valid(v) AND json_type(v, '$.payload') = 'OBJECT'
)
SELECT
  CASE WHEN json_type(p, '$.after') = 'OBJECT' THEN json_extract_string(p, '$.after.customerid')
       ELSE json_extract_string(p, '$.before.customerid') END AS customerID,
  json_extract_string(p, '$.after.gender') AS gender,
  CAST(json_extract(p, '$.after.seniorcitizen') AS INTEGER) AS SeniorCitizen,
  json_extract_string(p, '$.after.partner') AS Partner,
  json_extract_string(p, '$.after.dependents') AS Dependents,
  CAST(json_extract(p, '$.after.tenure') AS INTEGER) AS tenure,
  json_extract_string(p, '$.after.phoneservice') AS PhoneService,
  json_extract_string(p, '$.after.multiplelines') AS MultipleLines,
  json_extract_string(p, '$.after.internetservice') AS InternetService,
  json_extract_string(p, '$.after.onlinesecurity') AS OnlineSecurity,
  json_extract_string(p, '$.after.onlinebackup') AS OnlineBackup,
  json_extract_string(p, '$.after.deviceprotection') AS DeviceProtection,
  json_extract_string(p, '$.after.techsupport') AS TechSupport,
  json_extract_string(p, '$.after.streamingtv') AS StreamingTV,
  json_extract_string(p, '$.after.streamingmovies') AS StreamingMovies,
  json_extract_string(p, '$.after.contract') AS Contract,
  json_extract_string(p, '$.after.paperlessbilling') AS PaperlessBilling,
  json_extract_string(p, '$.after.paymentmethod') AS PaymentMethod,
  CAST(json_extract(p, '$.after.monthlycharges') AS INTEGER) AS MonthlyCharges,
  CAST(json_extract(p, '$.after.totalcharges') AS INTEGER) AS TotalCharges,
  json_extract_string(p, '$.after.churn') AS Churn,
  CASE WHEN json_type(p, '$.before') = 'OBJECT' THEN CAST(json_extract(p, '$.before') AS VARCHAR) END AS previous_data,
  json_extract_string(p, '$.op') AS operation,
  CAST(json_extract(p, '$.ts_ms') AS BIGINT) AS ts_ms,
  timezone('UTC', "timestamp") AS recorded_ts
FROM p
