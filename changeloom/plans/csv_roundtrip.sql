-- The labelled export as written: the CSV round trip must give back every row unchanged.
SELECT * FROM churn_accounts
