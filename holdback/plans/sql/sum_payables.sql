SELECT party_tax_id, party_name, account, count(*) AS line_count,
       coalesce(sum(amount), 0)::DECIMAL(24, 2) AS amount
FROM {normalized_payables}
WHERE party_name IS NOT NULL
GROUP BY ALL
