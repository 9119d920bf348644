WITH repeated AS (
    SELECT company_id, chart_id, account, party_id, period,
           count(*) AS row_count, count(DISTINCT [opening, closing]) AS version_count
    FROM balances
    WHERE company_id IS NOT NULL AND chart_id IS NOT NULL AND account IS NOT NULL
      AND party_id IS NOT NULL AND period IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT repeated.*, count(movement_id) AS line_count,
       coalesce(sum(amount), 0)::DECIMAL(24, 2) AS moved,
       coalesce(sum(amount * (row_count - 1)), 0)::DECIMAL(28, 2) AS counted_again
FROM repeated LEFT JOIN movements USING (company_id, chart_id, account, party_id, period)
GROUP BY ALL
