SELECT tax_id, count(*) AS party_count, count(DISTINCT party_name) AS name_count,
       count(DISTINCT [recoded_type]) AS type_count, max(party_id) AS last_party_id,
       last(recoded_type ORDER BY party_id) AS last_type
FROM {party_marks}
WHERE tax_id IS NOT NULL
GROUP BY tax_id
HAVING count(*) > 1
