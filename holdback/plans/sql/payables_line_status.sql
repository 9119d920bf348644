SELECT party_tax_id, party_name, invoice_no, line.account,
       TRY_CAST(line.amount AS DECIMAL(18, 2)) AS amount, description,
       CASE WHEN line.account NOT LIKE '2519%' THEN 'other_account'
            WHEN party_name IS NULL THEN 'no_name'
            WHEN description IS NULL THEN 'no_description'
            WHEN description NOT IN (SELECT description FROM tax_rules) THEN 'no_rule'
            WHEN TRY_CAST(line.amount AS DECIMAL(18, 2)) IS NULL THEN 'no_amount'
            ELSE 'kept' END AS status
FROM {normalized_payables} AS line
LEFT JOIN accounts ON accounts.account = line.account AND chart_id = 14
