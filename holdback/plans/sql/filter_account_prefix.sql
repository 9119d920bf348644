SELECT * FROM {ledger_lines} WHERE account LIKE '2519%'
