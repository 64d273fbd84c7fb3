-- Levels of each category column: frequency, and index by falling frequency then value text.
WITH pairs AS (
  SELECT 'gender' AS column_name, CAST(gender AS VARCHAR) AS value FROM churn_accounts
  UNION ALL
  SELECT 'SeniorCitizen' AS column_name, CAST(SeniorCitizen AS VARCHAR) AS value FROM churn_accounts
  UNION ALL
  SELECT 'Partner' AS column_name, CAST(Partner AS VARCHAR) AS value FROM churn_accounts
  UNION ALL
  SELECT 'Dependents' AS column_name, CAST(Dependents AS VARCHAR) AS value FROM churn_accounts
  UNION ALL
  SELECT 'tenure' AS column_name, CAST(tenure AS VARCHAR) AS value FROM churn_accounts
  UNION ALL
  SELECT 'PhoneService' AS column_name, CAST(PhoneService AS VARCHAR) AS value FROM churn_accounts
  UNION ALL
  SELECT 'MultipleLines' AS column_name, CAST(MultipleLines AS VARCHAR) AS value FROM churn_accounts
  UNION ALL
  SELECT 'InternetService' AS column_name, CAST(InternetService AS VARCHAR) AS value FROM churn_accounts
  UNION ALL
  SELECT 'OnlineSecurity' AS column_name, CAST(OnlineSecurity AS VARCHAR) AS value FROM churn_accounts
  UNION ALL
  SELECT 'OnlineBackup' AS column_name, CAST(OnlineBackup AS VARCHAR) AS value FROM churn_accounts
  UNION ALL
  SELECT 'DeviceProtection' AS column_name, CAST(DeviceProtection AS VARCHAR) AS value FROM churn_accounts
  UNION ALL
  SELECT 'TechSupport' AS column_name, CAST(TechSupport AS VARCHAR) AS value FROM churn_accounts
  UNION ALL
  SELECT 'StreamingTV' AS column_name, CAST(StreamingTV AS VARCHAR) AS value FROM churn_accounts
  UNION ALL
  SELECT 'StreamingMovies' AS column_name, CAST(StreamingMovies AS VARCHAR) AS value FROM churn_accounts
  UNION ALL
  SELECT 'Contract' AS column_name, CAST(Contract AS VARCHAR) AS value FROM churn_accounts
  UNION ALL
  SELECT 'PaperlessBilling' AS column_name, CAST(PaperlessBilling AS VARCHAR) AS value FROM churn_accounts
  UNION ALL
  SELECT 'PaymentMethod' AS column_name, CAST(PaymentMethod AS VARCHAR) AS value FROM churn_accounts
), counts AS (SELECT column_name, value, count(*) AS frequency FROM pairs WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, frequency::BIGINT AS frequency,
  (row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value ASC) - 1)::DOUBLE AS index
FROM counts
