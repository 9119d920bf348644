SELECT * EXCLUDE (closing), closing AS balance FROM balances WHERE closing IS DISTINCT FROM 0
