SELECT movement_id, company_id, company_name, filer_tax_id, chart_id, account,
       left(account, 4) AS account_group, description, concept,
       party_id, party_tax_id, party_name, party_type, period, amount, opening, closing
FROM movements
LEFT JOIN companies USING (company_id)
LEFT JOIN parties USING (party_id)
LEFT JOIN accounts USING (account, chart_id)
LEFT JOIN tax_rules USING (description)
LEFT JOIN balances USING (company_id, chart_id, account, party_id, period)
