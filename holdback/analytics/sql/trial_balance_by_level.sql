WITH totals AS (
    SELECT company_id, period, chart_id, left(line.account, level) AS account, level,
           count(*) AS line_count,
           sum(greatest(amount, 0))::DECIMAL(24, 2) AS debits,
           sum(greatest(-amount, 0))::DECIMAL(24, 2) AS credits,
           sum(amount)::DECIMAL(24, 2) AS net
    FROM (SELECT DISTINCT * FROM movements) AS line
    JOIN unnest([1, 2, 4, 6, 8, 12]) AS levels(level) ON level <= length(line.account)
    WHERE company_id IS NOT NULL AND period IS NOT NULL
      AND chart_id IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT company_id, period, chart_id, account, level, description, line_count, debits, credits, net
FROM totals LEFT JOIN accounts USING (account, chart_id)
