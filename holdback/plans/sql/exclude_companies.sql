SELECT * FROM balances WHERE company_id IS NULL OR company_id NOT IN (106, 107)
