WITH worklist AS (
    SELECT party_id, party_tax_id, party_name, party_type, count(*) AS line_count,
           count(DISTINCT company_id) AS company_count, sum(-amount)::DECIMAL(24, 2) AS withheld
    FROM {tax_lines} JOIN parties USING (party_id)
    WHERE amount < 0 AND (party_type IN ('J', 'N')) IS NOT TRUE
    GROUP BY ALL
), twins AS (
    SELECT party_tax_id, max_by(party_type, party_id) AS twin_type
    FROM parties WHERE party_type IN ('J', 'N') AND party_tax_id <> '9999999999' GROUP BY ALL
)
SELECT worklist.*, if(party_type = 'P', 'J', twin_type) AS suggested_type
FROM worklist LEFT JOIN twins USING (party_tax_id)
