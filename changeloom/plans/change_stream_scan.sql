-- Records of the customer topic, unchanged, replays included.
SELECT "key", "value", topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", timestampType
FROM change_records WHERE topic = 'cdcsrv.public.person_churn_history'
