WITH RECURSIVE monthly AS (
    SELECT company_id, party_id, period, (-sum(amount))::DECIMAL(24, 2) AS net_withheld,
           row_number() OVER (PARTITION BY company_id, party_id ORDER BY period) AS step
    FROM {unremitted_lines}
    WHERE company_id IS NOT NULL AND party_id IS NOT NULL
      AND period IS NOT NULL AND amount IS NOT NULL
    GROUP BY company_id, party_id, period
), carried AS (
    SELECT *, 0::DECIMAL(24, 2) AS credit_in FROM monthly WHERE step = 1
    UNION ALL
    SELECT monthly.*, greatest(carried.credit_in - carried.net_withheld, 0)
    FROM carried JOIN monthly
      ON monthly.company_id = carried.company_id AND monthly.party_id = carried.party_id
     AND monthly.step = carried.step + 1
)
SELECT company_id, party_id, period, net_withheld, credit_in,
       greatest(net_withheld - credit_in, 0)::DECIMAL(24, 2) AS payable,
       greatest(credit_in - net_withheld, 0)::DECIMAL(24, 2) AS credit_out
FROM carried
