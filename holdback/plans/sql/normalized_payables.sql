-- Payables lines with ids as digits and amounts in cents.
SELECT if(abs(party_tax_id) < 1e18, trunc(party_tax_id), 0)::BIGINT::VARCHAR AS party_tax_id,
       party_name,
       TRY_CAST(amount::VARCHAR AS DECIMAL(24, 2)) AS amount,
       if(abs(account) < 1e18, trunc(account), 0)::BIGINT::VARCHAR AS account,
       invoice_no
FROM payables
