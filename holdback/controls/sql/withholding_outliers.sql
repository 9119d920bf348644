WITH centred AS (
    SELECT movement_id, company_id, chart_id, account, -amount AS withheld,
           quantile_disc(-amount, 0.5) OVER (PARTITION BY company_id, chart_id, account) AS median
    FROM {tax_lines}
    WHERE amount < 0 AND company_id IS NOT NULL AND chart_id IS NOT NULL
)
SELECT *, (quantile_disc(abs(withheld - median), 0.5) OVER peers)::DECIMAL(18, 2) AS mad,
       count(*) OVER peers AS group_size
FROM centred
WINDOW peers AS (PARTITION BY company_id, chart_id, account)
QUALIFY group_size >= 10 AND mad > 0 AND withheld > median + 20 * mad::DECIMAL(24, 2)
