WITH paying AS (
    SELECT * FROM {rounding_allocation} WHERE period = 202501 AND allocated < 0
), lines AS (
    SELECT company_id, 1 AS place, 'tax' AS kind, chart_id, account, party_id,
           -sum(closing) AS amount
    FROM balances JOIN paying USING (company_id, period)
    WHERE account LIKE '2519%' AND length(account) = 12
    GROUP BY company_id, chart_id, account, party_id
    UNION ALL
    SELECT company_id, 2, 'bank', NULL, NULL, NULL, allocated FROM paying
    UNION ALL
    SELECT company_id, 3, 'rounding', NULL, NULL, NULL, exact_balance - allocated FROM paying
)
SELECT company_id,
       row_number() OVER (
           PARTITION BY company_id
           ORDER BY place, chart_id NULLS FIRST, account, party_id NULLS FIRST
       ) AS line_no,
       kind, chart_id, account, party_id, amount::DECIMAL(24, 2) AS amount
FROM lines WHERE amount <> 0
