WITH sums AS (
    SELECT company_id, chart_id, account, party_id, period, sum(amount) AS amount
    FROM {keyed_tax_lines} WHERE period IS NOT NULL GROUP BY ALL
)
SELECT company_id, chart_id, account, party_id, period, opening, closing,
       coalesce(amount, 0)::DECIMAL(24, 2) AS moved,
       (closing::DECIMAL(24, 2) - opening - moved)::DECIMAL(24, 2) AS difference,
       CASE WHEN is_stored IS NULL THEN 'no_balance'
            WHEN opening IS NULL OR closing IS NULL THEN 'incomplete' ELSE 'differs' END AS problem
FROM (SELECT *, true AS is_stored FROM {keyed_tax_balances})
FULL JOIN sums USING (company_id, chart_id, account, party_id, period)
WHERE difference IS DISTINCT FROM 0
