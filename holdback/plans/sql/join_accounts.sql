SELECT * FROM {ledger_lines} LEFT JOIN accounts USING (account, chart_id)
