SELECT *,
       if(abs(party_tax_id) < 1e18, trunc(party_tax_id), 0)::BIGINT::VARCHAR AS party_tax_id_text,
       if(abs(account) < 1e18, trunc(account), 0)::BIGINT::VARCHAR AS account_text
FROM payables
