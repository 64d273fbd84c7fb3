-- Insert, update and delete events between the two identity table versions.
WITH o AS (SELECT * FROM identity_snapshots WHERE snapshot_no = 1),
     n AS (SELECT * FROM identity_snapshots WHERE snapshot_no = 2)
SELECT coalesce(o.id, n.id) AS id,
  CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd' ELSE 'u' END AS op,
  CASE WHEN o.id IS NOT NULL THEN CAST(json_object('id', o.id, 'login_date', o.login_date - DATE '1970-01-01',
       'first_name', o.first_name, 'last_name', o.last_name, 'address', o.address, 'active', o.active) AS VARCHAR) END AS before,
  CASE WHEN n.id IS NOT NULL THEN CAST(json_object('id', n.id, 'login_date', n.login_date - DATE '1970-01-01',
       'first_name', n.first_name, 'last_name', n.last_name, 'address', n.address, 'active', n.active) AS VARCHAR) END AS after
FROM o FULL OUTER JOIN n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL
   OR (o.login_date, o.first_name, o.last_name, o.address, o.active)
      IS DISTINCT FROM (n.login_date, n.first_name, n.last_name, n.address, n.active)
