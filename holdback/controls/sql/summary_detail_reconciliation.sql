WITH detail AS (
    SELECT company_id, coalesce(sum(balance), 0)::DECIMAL(24, 2) AS detail_balance,
           count(*) AS all_rows, count(balance) AS known_rows
    FROM {withholding_detail}
    GROUP BY company_id
)
SELECT company_id, balance AS summary_balance, detail_balance,
       coalesce(all_rows, 0) AS detail_rows, coalesce(all_rows - known_rows, 0) AS open_rows,
       (coalesce(balance, 0) - coalesce(detail_balance, 0))::DECIMAL(24, 2) AS difference,
       CASE WHEN all_rows IS NULL THEN 'summary_only' WHEN balance IS NULL THEN 'detail_only'
            WHEN abs(difference) <= 500 THEN 'agrees' ELSE 'differs' END AS status
FROM {company_summary} FULL JOIN detail USING (company_id)
