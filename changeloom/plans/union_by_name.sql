-- Labelled rows and decoded history rows in one bag, by column name.
WITH h AS (
  SELECT json_extract(v, '$.payload') AS p, "timestamp" FROM (
    SELECT try(decode("value")) AS v, "timestamp" FROM change_records
    WHERE topic = 'cdcsrv.public.person_churn_history' AND "value" IS NOT NULL)
  WHERE v IS NOT NULL AND json_valid(v) AND json_type(v, '$.payload') = 'OBJECT'
)
SELECT customerID, Churn, MonthlyCharges, CAST(NULL AS VARCHAR) AS previous_data, CAST(NULL AS VARCHAR) AS operation,
       CAST(NULL AS BIGINT) AS ts_ms, CAST(NULL AS TIMESTAMP) AS recorded_ts
FROM churn_accounts
UNION ALL
SELECT CASE WHEN json_type(p, '$.after') = 'OBJECT' THEN json_extract_string(p, '$.after.customerid')
            ELSE json_extract_string(p, '$.before.customerid') END,
  json_extract_string(p, '$.after.churn'), CAST(json_extract(p, '$.after.monthlycharges') AS INTEGER),
  CASE WHEN json_type(p, '$.before') = 'OBJECT' THEN CAST(json_extract(p, '$.before') AS VARCHAR) END,
  json_extract_string(p, '$.op'), CAST(json_extract(p, '$.ts_ms') AS BIGINT), timezone('UTC', "timestamp")
FROM h
