SELECT *, abs(closing) AS amount FROM balances
