WITH RECURSIVE own AS (
    SELECT companies.company_id, coalesce(sum(closing), 0)::DECIMAL(24, 2) AS own_closing
    FROM companies LEFT JOIN balances
      ON balances.company_id = companies.company_id
     AND period = 202501 AND account LIKE '2519%' AND length(account) = 12
    GROUP BY ALL
), rooted AS (
    SELECT company_id, company_id AS root_id, 0 AS depth FROM companies
    WHERE (parent_company_id IN (SELECT company_id FROM companies)) IS NOT TRUE
    UNION ALL
    SELECT child.company_id, root_id, depth + 1
    FROM rooted JOIN companies AS child ON child.parent_company_id = rooted.company_id
), members AS (
    SELECT company_id AS head_id, company_id FROM companies
    UNION
    SELECT head_id, child.company_id
    FROM members JOIN companies AS child ON child.parent_company_id = members.company_id
), totals AS (
    SELECT head_id, count(*) AS group_size, sum(own_closing)::DECIMAL(24, 2) AS group_closing
    FROM members JOIN own USING (company_id) GROUP BY head_id
)
SELECT company_id, root_id, depth, own_closing, group_size, group_closing
FROM own LEFT JOIN rooted USING (company_id) JOIN totals ON head_id = company_id
