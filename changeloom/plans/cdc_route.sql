-- Snapshot events of the listed table only, with their topic.
SELECT 'cdcsrv.public.person_churn_history' AS topic, customerID AS record_key
FROM account_snapshots WHERE snapshot_no = 2
