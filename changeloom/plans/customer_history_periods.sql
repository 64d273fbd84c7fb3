-- Each version of a customer's row with the time span in which it held.
WITH r AS (
  SELECT try(decode("value")) AS v, "partition", "offset" FROM change_records
  WHERE topic = 'cdcsrv.public.person_churn_history' AND "value" IS NOT NULL
), p AS (
  SELECT json_extract(v, '$.payload') AS p, "partition", "offset" FROM r
  WHERE v IS NOT NULL AND json_valid(v) AND json_type(v, '$.payload') = 'OBJECT'
), changes AS (
  SELECT DISTINCT ON ("partition", "offset")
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
  json_extract_string(p, '$.op') AS op, CAST(json_extract(p, '$.source.lsn') AS BIGINT) AS lsn,
  make_timestamp(CAST(json_extract(p, '$.source.ts_ms') AS BIGINT) * 1000) AS ts
  FROM p
), images AS (
  SELECT customerID, lsn, ts, op, CASE WHEN op <> 'd' THEN struct_pack(gender := gender, SeniorCitizen := SeniorCitizen, Partner := Partner, Dependents := Dependents, tenure := tenure, PhoneService := PhoneService, MultipleLines := MultipleLines, InternetService := InternetService, OnlineSecurity := OnlineSecurity, OnlineBackup := OnlineBackup, DeviceProtection := DeviceProtection, TechSupport := TechSupport, StreamingTV := StreamingTV, StreamingMovies := StreamingMovies, Contract := Contract, PaperlessBilling := PaperlessBilling, PaymentMethod := PaymentMethod, MonthlyCharges := MonthlyCharges, TotalCharges := TotalCharges, Churn := Churn) END AS img FROM changes
), steps AS (
  SELECT *, lag(img) OVER (PARTITION BY customerID ORDER BY lsn) AS prev FROM images
), edges AS (
  SELECT *, lead(ts) OVER (PARTITION BY customerID ORDER BY lsn) AS next_ts FROM steps
  WHERE CAST(img AS VARCHAR) IS DISTINCT FROM CAST(prev AS VARCHAR)
)
SELECT customerID, row_number() OVER (PARTITION BY customerID ORDER BY lsn) AS period, ts AS valid_from, next_ts AS valid_to,
       img.gender AS gender, img.SeniorCitizen AS SeniorCitizen, img.Partner AS Partner, img.Dependents AS Dependents, img.tenure AS tenure, img.PhoneService AS PhoneService, img.MultipleLines AS MultipleLines, img.InternetService AS InternetService, img.OnlineSecurity AS OnlineSecurity, img.OnlineBackup AS OnlineBackup, img.DeviceProtection AS DeviceProtection, img.TechSupport AS TechSupport, img.StreamingTV AS StreamingTV, img.StreamingMovies AS StreamingMovies, img.Contract AS Contract, img.PaperlessBilling AS PaperlessBilling, img.PaymentMethod AS PaymentMethod, img.MonthlyCharges AS MonthlyCharges, img.TotalCharges AS TotalCharges, img.Churn AS Churn
FROM edges WHERE img IS NOT NULL
