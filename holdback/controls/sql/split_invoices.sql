WITH small AS (
    SELECT company_id, party_id, sum(amount) AS value, min(posted_at)::DATE AS day,
           voucher_id NOT IN (
               SELECT voucher_id FROM movements WHERE account LIKE '2519%' AND amount < 0
           ) AS untaxed
    FROM (SELECT DISTINCT * FROM movements WHERE account LIKE '5%' AND amount IS NOT NULL)
    GROUP BY voucher_id, company_id, party_id
    HAVING sum(amount) > 0 AND sum(amount) < 1000000
)
SELECT company_id, party_id, last_day, min(day) AS first_day,
       count(*) AS invoice_count, sum(value)::DECIMAL(24, 2) AS expense,
       count(*) FILTER (untaxed) AS untaxed_count,
       (sum(value) FILTER (untaxed))::DECIMAL(24, 2) AS untaxed_expense
FROM (SELECT DISTINCT company_id, party_id, day AS last_day FROM small)
JOIN small USING (company_id, party_id)
WHERE day BETWEEN last_day - 6 AND last_day
GROUP BY company_id, party_id, last_day
HAVING sum(value) >= 1000000 AND bool_or(untaxed)
