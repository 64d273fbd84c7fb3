-- Each present customer's latest row, upserted from the change stream (greatest source lsn wins).
WITH h AS (
  SELECT *, CAST(json_extract(p, '$.source.lsn') AS BIGINT) AS last_lsn, json_extract_string(p, '$.op') AS last_op
  FROM (
    SELECT json_extract(v, '$.payload') AS p FROM (
      SELECT try(decode("value")) AS v FROM change_records
      WHERE topic = 'cdcsrv.public.person_churn_history' AND "value" IS NOT NULL)
    WHERE v IS NOT NULL AND json_valid(v) AND json_type(v, '$.payload') = 'OBJECT')
), rows AS (
  SELECT CASE WHEN json_type(p, '$.after') = 'OBJECT' THEN json_extract_string(p, '$.after.customerid')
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
    last_lsn, last_op
  FROM h
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY last_lsn DESC) AS rn FROM rows
)
SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn, last_lsn, last_op FROM ranked WHERE rn = 1 AND last_op <> 'd'
