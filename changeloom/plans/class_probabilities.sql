-- Class probability columns of the stand-in vector [1 - p, p], p = ((tenure mod 16) + 0.5) / 16.
WITH s AS (SELECT customerID, tenure, ((tenure % 16) + 0.5) / 16.0 AS p FROM churn_accounts WHERE tenure IS NOT NULL)
SELECT customerID, tenure, 1 - p AS Prob_0, p AS Prob_1, CAST(1 - p AS FLOAT) AS ProbabilityNo, CAST(p AS FLOAT) AS ProbabilityYes FROM s
