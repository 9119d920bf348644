WITH later AS (
    SELECT company_id, chart_id, account, party_id, month_no - 1 AS month_no,
           opening AS next_opening, true AS continues
    FROM {monthly_balances}
)
SELECT company_id, chart_id, account, party_id, period, closing, next_opening,
       (coalesce(next_opening, 0)::DECIMAL(24, 2) - closing)::DECIMAL(24, 2) AS difference,
       if(continues, 'differs', 'dropped') AS problem
FROM {monthly_balances}
LEFT JOIN later USING (company_id, chart_id, account, party_id, month_no)
WHERE period <= 202501 AND if(continues, next_opening <> closing, closing <> 0)
