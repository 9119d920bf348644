-- The filer's detail of every period.
WITH filed AS (
    SELECT *, company_name LIKE '%POOLED%' OR company_id = 105 AS merged
    FROM {unsettled_groups}
    WHERE filer_tax_id = '900000001'
      AND company_id BETWEEN 101 AND 1000000000000000000 AND company_id <> 110
)
SELECT account, party_tax_id, party_name, party_type, description,
       if(merged, 105, company_id) AS company_id,
       if(merged, 'TRUST MERGED', company_name) AS company_name,
       opening, amount, balance, period, chart_id, base, withheld, concept,
       concept || ' ' || party_class AS concept_by_type
FROM filed LEFT JOIN {party_classes} USING (party_type)
