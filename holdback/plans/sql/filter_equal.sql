SELECT * FROM balances WHERE period = 202501
