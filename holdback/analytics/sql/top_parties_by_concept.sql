WITH totals AS (
    SELECT period, concept, party_id, sum(-amount)::DECIMAL(24, 2) AS withheld
    FROM {tax_lines} JOIN {ruled_accounts} USING (account, chart_id)
    WHERE amount < 0 AND period IS NOT NULL AND party_id IS NOT NULL
    GROUP BY ALL
)
SELECT period, concept,
       (row_number() OVER (peers ORDER BY withheld DESC, party_id))::INTEGER AS position,
       party_id, party_name, withheld, withheld / sum(withheld) OVER peers AS share
FROM totals LEFT JOIN parties USING (party_id)
WINDOW peers AS (PARTITION BY period, concept)
QUALIFY position <= 10
