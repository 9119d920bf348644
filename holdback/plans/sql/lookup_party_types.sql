SELECT * FROM {numbered_parties} WHERE party_tax_id IN {distinct_keys}
