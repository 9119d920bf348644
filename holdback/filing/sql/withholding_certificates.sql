WITH totals AS (
    SELECT company_id, party_id, party_tax_id, party_name, rule_no, concept, rate,
           (-sum(amount))::DECIMAL(24, 2) AS withheld
    FROM {unremitted_lines}
    JOIN {ruled_accounts} USING (account, chart_id)
    JOIN parties USING (party_id)
    WHERE period BETWEEN 202401 AND 202413 AND company_id IS NOT NULL
    GROUP BY ALL
    HAVING sum(amount) <> 0
)
SELECT company_id, dense_rank() OVER (PARTITION BY company_id ORDER BY party_id) AS certificate_no,
       party_id, party_tax_id, party_name, rule_no, concept, rate,
       if(rate = 0, 0, round_even(
           ((withheld * 1000000000000)::HUGEINT // (rate * 10000)::HUGEINT) * 0.00000001, 2
       ))::DECIMAL(28, 2) AS base, withheld,
       (sum(withheld) OVER (PARTITION BY company_id, party_id))::DECIMAL(24, 2) AS certificate_total
FROM totals
