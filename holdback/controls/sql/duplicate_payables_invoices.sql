WITH lines AS (
    SELECT trunc(party_tax_id)::BIGINT::VARCHAR AS party_tax_id, party_name,
           upper(regexp_replace(invoice_no, '[^A-Za-z0-9]', '', 'g')) AS invoice_key,
           trunc(account)::BIGINT::VARCHAR AS account,
           TRY_CAST(amount::VARCHAR AS DECIMAL(18, 2)) AS amount
    FROM payables
    WHERE abs(payables.party_tax_id) < 1e18 AND abs(payables.account) < 1e18
)
SELECT party_tax_id, invoice_key, account, amount, count(*) AS line_count,
       count(DISTINCT party_name) AS name_count, (amount * (count(*) - 1))::DECIMAL(24, 2) AS excess
FROM lines
WHERE invoice_key <> '' AND amount IS NOT NULL
GROUP BY party_tax_id, invoice_key, account, amount
HAVING count(*) > 1
