SELECT period,
       CASE WHEN company_id IS NULL OR chart_id IS NULL OR account IS NULL OR period IS NULL
                THEN 'missing_key'
            WHEN NOT regexp_full_match(account, '[0-9]{1,12}') THEN 'bad_account'
            WHEN line.amount IS NULL THEN 'missing_amount'
            WHEN companies.company_id IS NULL THEN 'unknown_company'
            ELSE 'loaded' END AS status,
       count(*) AS line_count, sum(copies - 1)::BIGINT AS repeats,
       coalesce(sum(line.amount), 0)::DECIMAL(24, 2) AS amount
FROM (SELECT *, count(*) AS copies FROM movements GROUP BY ALL) AS line
LEFT JOIN companies USING (company_id)
GROUP BY period, status
