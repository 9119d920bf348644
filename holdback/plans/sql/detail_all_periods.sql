SELECT filer_tax_id, company_id, period, chart_id, account, party_tax_id, party_name, party_type,
       opening, closing, balance, base, withheld, concept
FROM {unsettled_groups}
WHERE filer_tax_id IS NOT NULL AND period BETWEEN 202401 AND 202502
