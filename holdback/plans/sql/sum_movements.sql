SELECT filer_tax_id, company_id, company_name, period, chart_id, account,
       party_tax_id, party_name, party_type, opening, closing, sum(amount)::DECIMAL(24, 2) AS moved
FROM {join_balances} JOIN companies USING (company_id) LEFT JOIN parties USING (party_id)
GROUP BY ALL
