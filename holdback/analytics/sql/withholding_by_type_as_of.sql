WITH typed AS (
    SELECT period, amount, parties.party_type AS registered,
           CASE WHEN update_id IS NULL THEN parties.party_type
                WHEN op <> 'D' THEN party_updates.party_type END AS posted
    FROM {tax_lines} AS line
    LEFT JOIN parties ON parties.party_id = line.party_id
    LEFT JOIN party_updates ON party_updates.party_id = line.party_id AND changed_at <= posted_at
    WHERE amount < 0 AND period IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY movement_id ORDER BY changed_at DESC, update_id DESC)
)
SELECT period, if(registered IN ('J', 'N', 'F', 'P'), registered, 'NONE') AS register_type,
       if(posted IN ('J', 'N', 'F', 'P'), posted, 'NONE') AS posted_type,
       count(*) AS line_count, sum(-amount)::DECIMAL(24, 2) AS withheld
FROM typed
GROUP BY ALL
