WITH taxes AS (
    SELECT * FROM {tax_lines} QUALIFY count(*) OVER (PARTITION BY voucher_id) = 1
), expenses AS (
    SELECT voucher_id, sum(amount)::DECIMAL(24, 2) AS expense
    FROM (SELECT DISTINCT * FROM movements) WHERE account LIKE '5%' GROUP BY voucher_id
)
SELECT voucher_id, company_id, party_id, rule_no, expense, -amount AS withheld,
       round_even(expense * rate, 2)::DECIMAL(24, 2) AS expected,
       (withheld - expected)::DECIMAL(24, 2) AS difference
FROM taxes JOIN {ruled_accounts} USING (account, chart_id) JOIN expenses USING (voucher_id)
WHERE rate <> 0 AND expense <> 0 AND abs(difference) > 1
