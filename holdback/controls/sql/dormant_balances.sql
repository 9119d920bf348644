WITH monthly AS {monthly_balances}, runs AS (
    SELECT company_id, chart_id, account, party_id, closing, past.period
    FROM monthly AS present
    JOIN monthly AS past USING (company_id, chart_id, account, party_id, closing)
    WHERE present.period = 202501 AND past.period <= 202501 AND closing <> 0
    QUALIFY present.month_no - past.month_no + 1 = row_number() OVER (
        PARTITION BY company_id, chart_id, account, party_id ORDER BY past.period DESC)
), activity AS (
    SELECT company_id, chart_id, account, party_id, bool_or(period = 202501) AS is_active,
           max(period) FILTER (period < 202501) AS last_moved
    FROM movements GROUP BY ALL
)
SELECT company_id, chart_id, account, party_id, closing, min(period) AS unchanged_since,
       count(*)::INTEGER AS months_unchanged, last_moved
FROM runs LEFT JOIN activity USING (company_id, chart_id, account, party_id)
WHERE is_active IS NOT TRUE
GROUP BY ALL
