-- The rows of the detail for every company and period, before exclusions and merges.
WITH netted AS (
    SELECT filer_tax_id, company_id, company_name, period, chart_id, account, description,
           party_tax_id, party_name, party_type, opening, closing, rate, sign, concept,
           (sum(amount) + opening)::DECIMAL(24, 2) AS balance
    FROM movements
    JOIN companies USING (company_id)
    JOIN {ruled_accounts} USING (account, chart_id)
    LEFT JOIN parties USING (party_id)
    LEFT JOIN balances USING (company_id, chart_id, account, party_id, period)
    GROUP BY filer_tax_id, company_id, company_name, period, chart_id, account, description,
             party_tax_id, party_name, party_type, opening, closing, rate, sign, concept
)
SELECT *, abs(balance) AS amount,
       if(rate = 0, 0, round_even(
           ((abs(balance) * 1000000000000)::HUGEINT // (rate * 10000)::HUGEINT) * 0.00000001, 2
       ))::DECIMAL(28, 2) AS base,
       (abs(balance) * sign)::DECIMAL(24, 2) AS withheld
FROM netted
WHERE balance IS DISTINCT FROM 0
