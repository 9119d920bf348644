SELECT ['line', 'company', 'concept', 'total'][grouping(company_id, concept) + 1] AS level,
       company_id, concept, count(*) AS row_count,
       coalesce(sum(base), 0)::DECIMAL(28, 2) AS base,
       sum(tax)::DECIMAL(24, 2) AS withheld,
       sum(if(party_type = 'J', tax, 0))::DECIMAL(24, 2) AS withheld_entities,
       sum(if(party_type = 'N', tax, 0))::DECIMAL(24, 2) AS withheld_individuals,
       sum(if(party_type = 'F', tax, 0))::DECIMAL(24, 2) AS withheld_undetermined,
       sum(if(party_type IN ('J', 'N', 'F'), 0, tax))::DECIMAL(24, 2) AS withheld_other
FROM (SELECT *, coalesce(withheld, 0) AS tax FROM {withholding_detail})
GROUP BY CUBE (company_id, concept)
HAVING count(*) > 0
