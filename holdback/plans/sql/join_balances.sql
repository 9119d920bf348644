SELECT * FROM {ledger_lines}
LEFT JOIN balances USING (company_id, chart_id, account, party_id, period)
