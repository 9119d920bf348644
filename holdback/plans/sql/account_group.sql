SELECT *, left(account, 4) AS account_group FROM balances
