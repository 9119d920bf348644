SELECT * FROM {sum_closing_balances} WHERE balance <> 0
