-- The tax lines that name a company, a chart and a party.
SELECT * FROM {tax_lines}
WHERE company_id IS NOT NULL AND chart_id IS NOT NULL AND party_id IS NOT NULL
