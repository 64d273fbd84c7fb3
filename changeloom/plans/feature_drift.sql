-- Distance between the two exports' values of each model feature.
WITH both_tables AS (SELECT 1 AS o, 0 AS n, * FROM churn_accounts UNION ALL SELECT 0, 1, * FROM churn_accounts_new),
totals AS (SELECT sum(o) AS o_all, sum(n) AS n_all FROM both_tables),
c AS (
  SELECT feature, value, sum(o) AS o, sum(n) AS n FROM (SELECT o, n, gender, CAST(SeniorCitizen AS VARCHAR) AS SeniorCitizen, Partner, Dependents, CAST(tenure AS VARCHAR) AS tenure, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod FROM both_tables)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod))
  GROUP BY ALL
), categories AS (
  SELECT feature, sum(abs(o / o_all - n / n_all)) / 2 AS distance, sum(CASE WHEN o = 0 THEN n ELSE 0 END) AS unseen,
         coalesce(sum(o) FILTER (WHERE value IS NULL), 0) / any_value(o_all) AS old_nulls,
         coalesce(sum(n) FILTER (WHERE value IS NULL), 0) / any_value(n_all) AS new_nulls
  FROM c, totals GROUP BY feature
), a AS (
  SELECT feature, value, sum(o) AS o, sum(n) AS n FROM (SELECT o, n, MonthlyCharges, TotalCharges FROM both_tables)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (MonthlyCharges, TotalCharges))
  GROUP BY ALL
), bounds AS (
  SELECT feature, min(value) FILTER (WHERE o > 0) AS low, max(value) FILTER (WHERE o > 0) AS high,
         sum(o) FILTER (WHERE value IS NOT NULL) AS o_known, sum(n) FILTER (WHERE value IS NOT NULL) AS n_known,
         coalesce(sum(o) FILTER (WHERE value IS NULL), 0) / any_value(o_all) AS old_nulls,
         coalesce(sum(n) FILTER (WHERE value IS NULL), 0) / any_value(n_all) AS new_nulls
  FROM a, totals GROUP BY feature
), running AS (
  SELECT feature, value, n, sum(o) OVER w AS o_to, sum(n) OVER w AS n_to FROM a WHERE value IS NOT NULL
  WINDOW w AS (PARTITION BY feature ORDER BY value)
), amounts AS (
  SELECT feature, max(abs(o_to / o_known - n_to / n_known)) AS distance,
         sum(CASE WHEN value < low OR value > high THEN n ELSE 0 END) AS unseen, any_value(old_nulls) AS old_nulls,
         any_value(new_nulls) AS new_nulls
  FROM running JOIN bounds USING (feature) GROUP BY feature
)
SELECT feature, distance, CAST(unseen AS BIGINT) AS unseen, old_nulls, new_nulls FROM categories
UNION ALL SELECT feature, distance, CAST(unseen AS BIGINT), old_nulls, new_nulls FROM amounts
