WITH untaxed AS (
    SELECT DISTINCT * FROM movements
    WHERE account LIKE '5%' AND amount > 0
      AND voucher_id NOT IN (SELECT voucher_id FROM {tax_lines})
), taxed AS (
    SELECT * FROM {tax_lines} JOIN {ruled_accounts} USING (account, chart_id) WHERE amount < 0
)
SELECT untaxed.movement_id, company_id, party_id, untaxed.amount AS expense,
       taxed.movement_id AS precedent_id, rule_no,
       round_even(expense::DECIMAL(24, 2) * rate, 2)::DECIMAL(24, 2) AS missed
FROM untaxed JOIN taxed USING (company_id, party_id)
WHERE taxed.posted_at < untaxed.posted_at
QUALIFY 1 = row_number() OVER (
    PARTITION BY untaxed.movement_id ORDER BY taxed.posted_at DESC, taxed.movement_id DESC)
