WITH delays AS (
    SELECT *, (posted_at AT TIME ZONE 'UTC')::DATE
              - last_day(make_date(period // 100, period % 100, 1)) AS delay
    FROM {tax_lines}
    WHERE company_id IS NOT NULL
      AND period BETWEEN 190001 AND 299912 AND period % 100 BETWEEN 1 AND 12
)
SELECT company_id, period, count(*) AS line_count, count(*) FILTER (delay > 0) AS late_lines,
       coalesce(sum(amount) FILTER (delay > 0), 0)::DECIMAL(24, 2) AS late_amount,
       max(delay)::INTEGER AS max_days_late
FROM delays
GROUP BY ALL
HAVING max(delay) > 0
