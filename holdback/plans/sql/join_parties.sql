SELECT * FROM {ledger_lines} LEFT JOIN parties USING (party_id)
