WITH moved AS (
    SELECT company_id, chart_id, account, party_id, period, sum(amount)::DECIMAL(28, 2) AS moved
    FROM movements WHERE account LIKE '2519%' GROUP BY ALL
)
SELECT *, (moved + opening)::DECIMAL(24, 2) AS balance
FROM moved LEFT JOIN balances USING (company_id, chart_id, account, party_id, period)
