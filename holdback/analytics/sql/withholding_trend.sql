WITH totals AS (
    SELECT company_id, if(period = 202413, 202412, period) AS period, sum(-amount) AS tax
    FROM {tax_lines} WHERE amount < 0 AND company_id IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT company_id, unnest((SELECT list(period) FROM {calendar_months})) AS period
    FROM (SELECT DISTINCT company_id FROM totals JOIN {calendar_months} USING (period))
)
SELECT company_id, period, coalesce(tax, 0)::DECIMAL(24, 2) AS withheld,
       lag(withheld) OVER (PARTITION BY company_id ORDER BY period) AS previous,
       (withheld - previous) / nullif(previous, 0) AS change_ratio,
       (sum(withheld) OVER (PARTITION BY company_id, period // 100 ORDER BY period))::DECIMAL(24, 2)
           AS year_to_date
FROM grid LEFT JOIN totals USING (company_id, period)
