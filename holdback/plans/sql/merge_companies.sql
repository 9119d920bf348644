WITH flagged AS (
    SELECT *, company_name LIKE '%POOLED%' OR company_id = 105 AS merged FROM companies
)
SELECT company_id AS original_id, if(merged, 105, company_id) AS company_id,
       if(merged, 'TRUST MERGED', company_name) AS company_name
FROM flagged
