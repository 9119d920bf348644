SELECT * FROM {ledger_lines} WHERE length(account) = 12
