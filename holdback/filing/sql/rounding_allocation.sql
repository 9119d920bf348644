WITH exact AS (
    SELECT filer_tax_id, period, company_id, sum(closing)::DECIMAL(24, 2) AS exact_balance,
           (exact_balance % 1000 + 1000) % 1000 AS remainder
    FROM balances JOIN companies USING (company_id)
    WHERE account LIKE '2519%' AND length(account) = 12
      AND period IS NOT NULL AND closing IS NOT NULL AND filer_tax_id IS NOT NULL
    GROUP BY filer_tax_id, period, company_id
), ranked AS (
    SELECT *, round_even(sum(exact_balance) OVER filer, -3)::BIGINT AS filer_total,
           sum(exact_balance - remainder) OVER filer AS floors,
           row_number() OVER (filer ORDER BY remainder DESC, company_id) AS place
    FROM exact
    WINDOW filer AS (PARTITION BY filer_tax_id, period)
)
SELECT filer_tax_id, period, company_id, exact_balance,
       round_even(exact_balance, -3)::BIGINT AS rounded,
       (exact_balance - remainder + if(place * 1000 <= filer_total - floors, 1000, 0))::BIGINT
           AS allocated,
       filer_total
FROM ranked
