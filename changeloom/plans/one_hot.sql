-- Payment method and contract as one-hot lists: one slot per level by falling frequency, plus one for null.
WITH pl AS (SELECT PaymentMethod AS v, count(*) AS n FROM churn_accounts WHERE PaymentMethod IS NOT NULL GROUP BY 1),
pi AS (SELECT v, row_number() OVER (ORDER BY n DESC, v ASC) - 1 AS i FROM pl),
cl AS (SELECT Contract AS v, count(*) AS n FROM churn_accounts WHERE Contract IS NOT NULL GROUP BY 1),
ci AS (SELECT v, row_number() OVER (ORDER BY n DESC, v ASC) - 1 AS i FROM cl),
base AS (
  SELECT a.customerID, a.PaymentMethod, a.Contract, p.i AS pidx, c.i AS cidx,
         (SELECT count(*) FROM pi) AS np, (SELECT count(*) FROM ci) AS nc
  FROM churn_accounts a
  LEFT JOIN pi p ON a.PaymentMethod = p.v
  LEFT JOIN ci c ON a.Contract = c.v
)
SELECT customerID, PaymentMethod, Contract,
  list_transform(range(0, np + 1), lambda j: CASE WHEN j = coalesce(pidx, np) THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS PaymentVec,
  list_transform(range(0, nc + 1), lambda j: CASE WHEN j = coalesce(cidx, nc) THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS ContractVec
FROM base
