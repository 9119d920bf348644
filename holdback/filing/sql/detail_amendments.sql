WITH on_time AS (
    SELECT * FROM movements WHERE posted_at < TIMESTAMPTZ '2025-02-05 00:00:00+00'
), versions AS (
    (WITH movements AS (SELECT * FROM on_time) SELECT true AS filed, * FROM {withholding_detail})
    UNION ALL
    SELECT false, * FROM {withholding_detail}
), totals AS (
    SELECT company_id, account, party_tax_id,
           (sum(coalesce(withheld, 0)) FILTER (filed))::DECIMAL(24, 2) AS filed_withheld,
           (sum(coalesce(withheld, 0)) FILTER (NOT filed))::DECIMAL(24, 2) AS current_withheld
    FROM versions
    GROUP BY ALL
)
SELECT company_id, account, party_tax_id,
       CASE WHEN filed_withheld IS NULL THEN 'added'
            WHEN current_withheld IS NULL THEN 'removed' ELSE 'changed' END AS change,
       filed_withheld, current_withheld,
       (coalesce(current_withheld, 0) - coalesce(filed_withheld, 0))::DECIMAL(24, 2) AS difference
FROM totals
WHERE filed_withheld IS DISTINCT FROM current_withheld
