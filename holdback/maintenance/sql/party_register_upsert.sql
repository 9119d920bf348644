SELECT party_id, party_tax_id, party_name, party_type, update_id AS last_update_id
FROM {last_party_updates} WHERE op <> 'D'
UNION ALL
SELECT party_id, party_tax_id, party_name, party_type, NULL
FROM parties ANTI JOIN party_updates USING (party_id)
