SELECT * FROM {join_accounts} WHERE description IN (SELECT description FROM tax_rules)
