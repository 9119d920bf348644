SELECT movement_id, concept, party_type, concept || ' ' || party_class AS concept_by_type
FROM {attach_rules}
LEFT JOIN parties USING (party_id)
LEFT JOIN {party_classes} USING (party_type)
