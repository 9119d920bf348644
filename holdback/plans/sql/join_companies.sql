SELECT * EXCLUDE (parent_company_id) FROM {ledger_lines} LEFT JOIN companies USING (company_id)
