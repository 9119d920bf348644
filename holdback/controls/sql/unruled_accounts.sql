-- Each non-ASCII letter stands as one '?', because this dialect measures distance in bytes.
WITH unruled AS (
    SELECT account, chart_id, description,
           CASE WHEN accounts.account IS NULL THEN 'not_in_chart'
                WHEN description IS NULL THEN 'no_description' ELSE 'no_rule' END AS problem,
           count(*) AS line_count, sum(if(amount < 0, -amount, 0))::DECIMAL(24, 2) AS withheld
    FROM movements LEFT JOIN accounts USING (account, chart_id)
    WHERE account LIKE '2519%' AND length(account) = 12 AND chart_id IS NOT NULL
      AND (description IN (SELECT description FROM tax_rules)) IS NOT TRUE
    GROUP BY ALL
)
SELECT unruled.*, rule_no AS nearest_rule_no, distance::INTEGER AS distance
FROM unruled LEFT JOIN LATERAL (
    SELECT rule_no, levenshtein(
               upper(regexp_replace(unruled.description, '[^[:ascii:]]', '?', 'g')),
               upper(regexp_replace(tax_rules.description, '[^[:ascii:]]', '?', 'g'))) AS distance
    FROM tax_rules WHERE distance <= 3 ORDER BY distance, rule_no LIMIT 1
) ON true
