SELECT company_id, period, left(account, 4) AS account_group,
       sum(closing)::DECIMAL(24, 2) AS balance
FROM balances
GROUP BY ALL
