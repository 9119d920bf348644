WITH laid_out AS (
    SELECT movement_id, company_id, party_id, -amount AS withheld,
           (sum(-amount) OVER (ORDER BY movement_id))::DECIMAL(28, 2) AS cumulative
    FROM {tax_lines} WHERE amount < 0
), picks AS (
    SELECT pick_no::INTEGER AS pick_no,
           (2 * pick_no - 1) * (SELECT max(cumulative) FROM laid_out) AS point
    FROM range(1, 501) AS numbers(pick_no)
)
SELECT pick_no, laid_out.*
FROM picks ASOF JOIN laid_out ON point <= cumulative * 1000
