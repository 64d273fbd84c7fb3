-- Share of labelled rows whose stand-in prediction equals the folded label.
WITH s AS (
  SELECT CASE lower(trim(Churn)) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' END AS label,
         CASE WHEN ((tenure % 16) + 0.5) / 16.0 > 0.5 THEN 'Yes' ELSE 'No' END AS pred
  FROM churn_accounts WHERE tenure IS NOT NULL
), c AS (SELECT count(*) AS n, coalesce(sum(CASE WHEN label = pred THEN 1 ELSE 0 END), 0) AS k FROM s WHERE label IS NOT NULL)
SELECT n::BIGINT AS "rows", k::BIGINT AS correct, CASE WHEN n > 0 THEN k / n END::DOUBLE AS accuracy FROM c
