-- The parties whose tax id is a number, with its integer part and their recoded type.
SELECT coalesce(nullif(ltrim(split_part(party_tax_id, '.', 1), '0'), ''), '0') AS party_tax_id,
       party_id,
       CASE WHEN party_type IN ('J', 'N', 'F') THEN party_type WHEN party_type = 'P' THEN 'J' END
           AS party_type
FROM parties
WHERE regexp_full_match(parties.party_tax_id, '[0-9]+(\.[0-9]+)?')
