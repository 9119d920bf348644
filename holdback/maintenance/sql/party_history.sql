WITH timeline AS (
    SELECT party_id, changed_at AS valid_from,
           if(op = 'D', NULL, [party_tax_id, party_name, party_type]) AS state
    FROM party_updates
    QUALIFY row_number() OVER (PARTITION BY party_id, changed_at ORDER BY update_id DESC) = 1
    UNION ALL
    SELECT party_id, NULL, [party_tax_id, party_name, party_type] FROM parties
), changes AS (
    SELECT * FROM timeline
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY party_id ORDER BY valid_from NULLS FIRST)
)
SELECT party_id, (count(state) OVER in_order)::INTEGER AS version,
       state[1] AS party_tax_id, state[2] AS party_name, state[3] AS party_type,
       valid_from, lead(valid_from) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY party_id ORDER BY valid_from NULLS FIRST)
QUALIFY state IS NOT NULL
