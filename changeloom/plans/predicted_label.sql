-- Label text of the stand-in predicted index under the alphabetical label encoding (0 No, 1 Yes).
WITH s AS (SELECT customerID, tenure, ((tenure % 16) + 0.5) / 16.0 AS p FROM churn_accounts WHERE tenure IS NOT NULL)
SELECT customerID, tenure, CASE WHEN p > 0.5 THEN 1.0 ELSE 0.0 END::DOUBLE AS predicted_index,
       CASE WHEN p > 0.5 THEN 'Yes' ELSE 'No' END AS Prediction FROM s
