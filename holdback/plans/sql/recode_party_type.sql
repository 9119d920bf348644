SELECT *,
       CASE WHEN party_type IN ('J', 'N', 'F') THEN party_type WHEN party_type = 'P' THEN 'J' END
           AS recoded_type
FROM parties
