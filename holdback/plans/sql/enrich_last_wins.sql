SELECT line.*, party_type
FROM {normalized_payables} AS line JOIN {payables_party_types} USING (party_tax_id)
