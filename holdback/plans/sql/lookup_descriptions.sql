SELECT account, description FROM accounts
WHERE chart_id = 14 AND account IN (SELECT account FROM {normalized_payables})
