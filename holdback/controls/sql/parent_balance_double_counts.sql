WITH sums AS (
    SELECT company_id, chart_id, period, account, sum(closing)::DECIMAL(24, 2) AS total
    FROM balances WHERE account LIKE '2519%' AND closing IS NOT NULL GROUP BY ALL
)
SELECT company_id, chart_id, period, parent.account, parent.total AS own_closing,
       sum(leaf.total)::DECIMAL(24, 2) AS leaf_closing, count(*) AS leaf_count,
       parent.total = sum(leaf.total) AS is_total
FROM sums AS parent JOIN sums AS leaf USING (company_id, chart_id, period)
WHERE length(parent.account) < 12 AND length(leaf.account) = 12
  AND starts_with(leaf.account, parent.account)
GROUP BY company_id, chart_id, period, parent.account, parent.total
