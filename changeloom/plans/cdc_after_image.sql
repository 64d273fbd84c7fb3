-- After image of every customer change record (nulls for tombstones, bad values and deletes).
WITH r AS (
  SELECT "partition", "offset", try(decode("value")) AS v FROM change_records
  WHERE topic = 'cdcsrv.public.person_churn_history'
), p AS (
  SELECT "partition", "offset",
         CASE WHEN v IS NOT NULL AND json_valid(v) AND json_type(v, '$.payload.after') = 'OBJECT'
              THEN json_extract(v, '$.payload.after') END AS a
  FROM r
)
SELECT "partition", "offset",
  json_extract_string(a, '$.customerid') AS customerID,
  json_extract_string(a, '$.gender') AS gender,
  CAST(json_extract(a, '$.seniorcitizen') AS INTEGER) AS SeniorCitizen,
  json_extract_string(a, '$.partner') AS Partner,
  json_extract_string(a, '$.dependents') AS Dependents,
  CAST(json_extract(a, '$.tenure') AS INTEGER) AS tenure,
  json_extract_string(a, '$.phoneservice') AS PhoneService,
  json_extract_string(a, '$.multiplelines') AS MultipleLines,
  json_extract_string(a, '$.internetservice') AS InternetService,
  json_extract_string(a, '$.onlinesecurity') AS OnlineSecurity,
  json_extract_string(a, '$.onlinebackup') AS OnlineBackup,
  json_extract_string(a, '$.deviceprotection') AS DeviceProtection,
  json_extract_string(a, '$.techsupport') AS TechSupport,
  json_extract_string(a, '$.streamingtv') AS StreamingTV,
  json_extract_string(a, '$.streamingmovies') AS StreamingMovies,
  json_extract_string(a, '$.contract') AS Contract,
  json_extract_string(a, '$.paperlessbilling') AS PaperlessBilling,
  json_extract_string(a, '$.paymentmethod') AS PaymentMethod,
  CAST(json_extract(a, '$.monthlycharges') AS INTEGER) AS MonthlyCharges,
  CAST(json_extract(a, '$.totalcharges') AS INTEGER) AS TotalCharges,
  json_extract_string(a, '$.churn') AS Churn
FROM p
