-- The filer's summary of every period.
SELECT company_id, company_name, filer_tax_id, left(account, 4) AS account_group,
       round_even(sum(closing), -3)::BIGINT AS balance, period
FROM balances JOIN companies USING (company_id)
WHERE filer_tax_id = '900000001' AND company_id NOT IN (106, 107)
  AND regexp_full_match(account, '2519[0-9]*')
  AND TRY_CAST(account AS BIGINT) BETWEEN 2519 AND 251905059999
GROUP BY ALL
HAVING sum(closing) <> 0
