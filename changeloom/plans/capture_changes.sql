-- Insert, update and delete events between the two customer table versions.
WITH o AS (SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn FROM account_snapshots WHERE snapshot_no = 1),
     n AS (SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn FROM account_snapshots WHERE snapshot_no = 2)
SELECT coalesce(o.customerID, n.customerID) AS customerID,
  CASE WHEN o.customerID IS NULL THEN 'c' WHEN n.customerID IS NULL THEN 'd' ELSE 'u' END AS op,
  CASE WHEN o.customerID IS NOT NULL THEN CAST(json_object('customerid', o.customerID, 'gender', o.gender, 'seniorcitizen', o.SeniorCitizen, 'partner', o.Partner, 'dependents', o.Dependents, 'tenure', o.tenure, 'phoneservice', o.PhoneService, 'multiplelines', o.MultipleLines, 'internetservice', o.InternetService, 'onlinesecurity', o.OnlineSecurity, 'onlinebackup', o.OnlineBackup, 'deviceprotection', o.DeviceProtection, 'techsupport', o.TechSupport, 'streamingtv', o.StreamingTV, 'streamingmovies', o.StreamingMovies, 'contract', o.Contract, 'paperlessbilling', o.PaperlessBilling, 'paymentmethod', o.PaymentMethod, 'monthlycharges', o.MonthlyCharges, 'totalcharges', o.TotalCharges, 'churn', o.Churn) AS VARCHAR) END AS before,
  CASE WHEN n.customerID IS NOT NULL THEN CAST(json_object('customerid', n.customerID, 'gender', n.gender, 'seniorcitizen', n.SeniorCitizen, 'partner', n.Partner, 'dependents', n.Dependents, 'tenure', n.tenure, 'phoneservice', n.PhoneService, 'multiplelines', n.MultipleLines, 'internetservice', n.InternetService, 'onlinesecurity', n.OnlineSecurity, 'onlinebackup', n.OnlineBackup, 'deviceprotection', n.DeviceProtection, 'techsupport', n.TechSupport, 'streamingtv', n.StreamingTV, 'streamingmovies', n.StreamingMovies, 'contract', n.Contract, 'paperlessbilling', n.PaperlessBilling, 'paymentmethod', n.PaymentMethod, 'monthlycharges', n.MonthlyCharges, 'totalcharges', n.TotalCharges, 'churn', n.Churn) AS VARCHAR) END AS after
FROM o FULL OUTER JOIN n ON o.customerID = n.customerID
WHERE o.customerID IS NULL OR n.customerID IS NULL
   OR (o.gender, o.SeniorCitizen, o.Partner, o.Dependents, o.tenure, o.PhoneService, o.MultipleLines, o.InternetService,
       o.OnlineSecurity, o.OnlineBackup, o.DeviceProtection, o.TechSupport, o.StreamingTV, o.StreamingMovies, o.Contract,
       o.PaperlessBilling, o.PaymentMethod, o.MonthlyCharges, o.TotalCharges, o.Churn)
      IS DISTINCT FROM
      (n.gender, n.SeniorCitizen, n.Partner, n.Dependents, n.tenure, n.PhoneService, n.MultipleLines, n.InternetService,
       n.OnlineSecurity, n.OnlineBackup, n.DeviceProtection, n.TechSupport, n.StreamingTV, n.StreamingMovies, n.Contract,
       n.PaperlessBilling, n.PaymentMethod, n.MonthlyCharges, n.TotalCharges, n.Churn)
