SELECT DISTINCT party_tax_id FROM {normalized_payables}
