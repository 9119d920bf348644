SELECT CASE WHEN period IS DISTINCT FROM 202501 THEN 'period'
            WHEN (account LIKE '2519%') IS NOT TRUE THEN 'prefix'
            WHEN length(account) <> 12 THEN 'not_leaf'
            WHEN (company_id BETWEEN 101 AND 1000000000000000000) IS NOT TRUE THEN 'company_range'
            WHEN filer_tax_id IS DISTINCT FROM '900000001' THEN 'filer'
            WHEN description IS NULL THEN 'no_description'
            WHEN rule_no IS NULL THEN 'no_rule'
            WHEN company_id = 110 THEN 'excluded'
            ELSE 'kept' END AS reason,
       count(*) AS line_count, count(DISTINCT company_id) AS company_count,
       coalesce(sum(amount), 0)::DECIMAL(24, 2) AS amount
FROM movements
LEFT JOIN companies USING (company_id)
LEFT JOIN accounts USING (account, chart_id)
LEFT JOIN tax_rules USING (description)
GROUP BY reason
