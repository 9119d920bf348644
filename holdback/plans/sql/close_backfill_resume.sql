WITH detail AS (
    SELECT period, count(*) AS detail_rows, sum(base) AS base, sum(withheld) AS withheld
    FROM {detail_of_periods} GROUP BY period
), summary AS (
    SELECT period, count(*) AS summary_rows, sum(balance) AS balance
    FROM {summary_of_periods} GROUP BY period
)
SELECT period, coalesce(detail_rows, 0) AS detail_rows, coalesce(summary_rows, 0) AS summary_rows,
       coalesce(base, 0)::DECIMAL(28, 2) AS base, coalesce(withheld, 0)::DECIMAL(24, 2) AS withheld,
       coalesce(balance, 0)::BIGINT AS summary_balance
FROM {calendar_months} LEFT JOIN detail USING (period) LEFT JOIN summary USING (period)
