WITH reports AS (
    SELECT 'detail' AS report, period, company_id, count(*) AS row_count,
           count(*) - count(balance) AS open_rows,
           coalesce(sum(balance), 0)::DECIMAL(24, 2) AS balance,
           coalesce(sum(base), 0)::DECIMAL(28, 2) AS base,
           coalesce(sum(withheld), 0)::DECIMAL(24, 2) AS withheld
    FROM {detail_of_periods} WHERE period BETWEEN 202411 AND 202501
    GROUP BY period, company_id
    UNION ALL
    SELECT 'summary', 202501, company_id, count(*), 0, sum(balance)::DECIMAL(24, 2), NULL, NULL
    FROM {company_summary} GROUP BY company_id
)
SELECT unnest(['parquet', 'csv', 'xlsx']) AS format, * FROM reports
