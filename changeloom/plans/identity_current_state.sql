-- Each present person's latest identity row, upserted from the change stream.
WITH h AS (
  SELECT json_extract(v, '$.payload') AS p FROM (
    SELECT try(decode("value")) AS v FROM change_records
    WHERE topic = 'cdcsrv.public.person_identity' AND "value" IS NOT NULL)
  WHERE v IS NOT NULL AND json_valid(v) AND json_type(v, '$.payload') = 'OBJECT'
), rows AS (
  SELECT CAST(CASE WHEN json_type(p, '$.after') = 'OBJECT' THEN json_extract(p, '$.after.id')
                   ELSE json_extract(p, '$.before.id') END AS BIGINT) AS id,
    CAST(DATE '1970-01-01' + CAST(json_extract(p, '$.after.login_date') AS INTEGER) AS DATE) AS login_date,
    json_extract_string(p, '$.after.first_name') AS first_name,
    json_extract_string(p, '$.after.last_name') AS last_name,
    json_extract_string(p, '$.after.address') AS address,
    CAST(json_extract(p, '$.after.active') AS BOOLEAN) AS active,
    CAST(json_extract(p, '$.source.lsn') AS BIGINT) AS last_lsn,
    json_extract_string(p, '$.op') AS last_op
  FROM h
), ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_lsn DESC) AS rn FROM rows)
SELECT id, login_date, first_name, last_name, address, active, last_lsn, last_op FROM ranked WHERE rn = 1 AND last_op <> 'd'
