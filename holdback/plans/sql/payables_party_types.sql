WITH vendors AS (
    SELECT party_tax_id, count(*) AS line_count FROM {normalized_payables} GROUP BY ALL
), winners AS (
    SELECT *, count(*) OVER (PARTITION BY party_tax_id) AS matches
    FROM {numbered_parties}
    QUALIFY row_number() OVER (PARTITION BY party_tax_id ORDER BY party_id DESC) = 1
)
SELECT party_tax_id, line_count, coalesce(matches, 0) AS match_count, party_id, party_type
FROM vendors LEFT JOIN winners USING (party_tax_id)
