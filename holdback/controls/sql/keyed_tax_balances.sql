-- The different withholding balances that name a company, a chart, a party and a period.
SELECT DISTINCT * FROM balances
WHERE account LIKE '2519%' AND company_id IS NOT NULL AND chart_id IS NOT NULL
  AND party_id IS NOT NULL AND period IS NOT NULL
