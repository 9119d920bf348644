WITH facts AS (
    SELECT 'movements' AS source_table, company_id, party_id, chart_id, account, period
    FROM movements
    UNION ALL
    SELECT 'balances', company_id, party_id, chart_id, account, period FROM balances
), orphans AS (
    SELECT source_table, 'accounts' AS master_table, chart_id AS missing_id, account, period
    FROM facts ANTI JOIN accounts USING (account, chart_id) WHERE account IS NOT NULL
    UNION ALL
    SELECT source_table, 'companies', company_id, NULL, period
    FROM facts ANTI JOIN companies USING (company_id)
    UNION ALL
    SELECT source_table, 'parties', party_id, NULL, period
    FROM facts ANTI JOIN parties USING (party_id)
)
SELECT source_table, master_table, missing_id, account, count(*) AS row_count,
       min(period) AS first_period, max(period) AS last_period
FROM orphans
WHERE missing_id IS NOT NULL
GROUP BY ALL
