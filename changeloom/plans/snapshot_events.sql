-- Every current customer row as a snapshot-read event; the greatest id is the last one.
WITH n AS (SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn FROM account_snapshots WHERE snapshot_no = 2)
SELECT n.customerID, 'r' AS op, CAST(NULL AS VARCHAR) AS before, CAST(json_object('customerid', n.customerID, 'gender', n.gender, 'seniorcitizen', n.SeniorCitizen, 'partner', n.Partner, 'dependents', n.Dependents, 'tenure', n.tenure, 'phoneservice', n.PhoneService, 'multiplelines', n.MultipleLines, 'internetservice', n.InternetService, 'onlinesecurity', n.OnlineSecurity, 'onlinebackup', n.OnlineBackup, 'deviceprotection', n.DeviceProtection, 'techsupport', n.TechSupport, 'streamingtv', n.StreamingTV, 'streamingmovies', n.StreamingMovies, 'contract', n.Contract, 'paperlessbilling', n.PaperlessBilling, 'paymentmethod', n.PaymentMethod, 'monthlycharges', n.MonthlyCharges, 'totalcharges', n.TotalCharges, 'churn', n.Churn) AS VARCHAR) AS after,
  CASE WHEN n.customerID = (SELECT max(customerID) FROM n) THEN 'last' ELSE 'true' END AS snapshot
FROM n
