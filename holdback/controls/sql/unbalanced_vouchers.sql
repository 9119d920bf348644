SELECT voucher_id, min(company_id) AS company_id, count(*) AS line_count,
       count(*) - count(amount) AS null_amounts,
       sum(if(amount > 0, amount, 0))::DECIMAL(24, 2) AS debits,
       sum(if(amount < 0, -amount, 0))::DECIMAL(24, 2) AS credits,
       coalesce(sum(amount), 0)::DECIMAL(24, 2) AS difference,
       bool_or(account LIKE '2519%') IS TRUE AS has_tax
FROM (SELECT DISTINCT * FROM movements)
GROUP BY voucher_id
HAVING difference <> 0 OR null_amounts > 0
