-- The full-length withholding accounts that have a rule.
SELECT account, chart_id, description, rule_no, rate, sign, concept
FROM accounts JOIN tax_rules USING (description)
WHERE account LIKE '2519%' AND length(account) = 12
