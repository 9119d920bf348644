SELECT * FROM {join_accounts} JOIN tax_rules USING (description)
