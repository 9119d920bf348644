SELECT account, party_tax_id, party_name, party_type, description,
       110::BIGINT AS company_id, 'TRUST PAYABLES' AS company_name, 0::DECIMAL(18, 2) AS opening,
       amount, amount AS balance, 202501 AS period, chart_id,
       if(rate = 0, 0, round_even(
           ((amount * 1000000000000)::HUGEINT // (rate * 10000)::HUGEINT) * 0.00000001, 2
       ))::DECIMAL(28, 2) AS base,
       (amount * sign)::DECIMAL(24, 2) AS withheld, concept
FROM {sum_payables}
JOIN accounts USING (account)
JOIN tax_rules USING (description)
JOIN {payables_party_types} USING (party_tax_id)
WHERE account LIKE '2519%' AND chart_id = 14 AND amount <> 0
