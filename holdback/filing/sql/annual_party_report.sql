SELECT filer_tax_id, coalesce(numbered.party_tax_id, '0') AS tax_id,
       first(party_name ORDER BY parties.party_id DESC NULLS LAST) AS party_name,
       count(DISTINCT company_id) AS company_count,
       sum(if(period BETWEEN 202401 AND 202403, -amount, 0))::DECIMAL(24, 2) AS q1,
       sum(if(period BETWEEN 202404 AND 202406, -amount, 0))::DECIMAL(24, 2) AS q2,
       sum(if(period BETWEEN 202407 AND 202409, -amount, 0))::DECIMAL(24, 2) AS q3,
       sum(if(period BETWEEN 202410 AND 202413, -amount, 0))::DECIMAL(24, 2) AS q4,
       sum(-amount)::DECIMAL(24, 2) AS withheld
FROM {unremitted_lines} AS line
JOIN companies USING (company_id)
LEFT JOIN parties ON parties.party_id = line.party_id
LEFT JOIN {numbered_parties} AS numbered ON numbered.party_id = line.party_id
WHERE period BETWEEN 202401 AND 202413 AND amount IS NOT NULL AND filer_tax_id IS NOT NULL
GROUP BY filer_tax_id, tax_id
