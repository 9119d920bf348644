WITH moves AS (
    SELECT company_id, chart_id, account, party_id, months.period, sum(amount) AS amount
    FROM {keyed_tax_lines} AS line
    JOIN {calendar_months} AS months
      ON months.period = if(line.period = 202413, 202412, line.period)
    GROUP BY ALL
), starts AS (
    SELECT company_id, chart_id, account, party_id, period AS first_month,
           coalesce(opening, 0) AS first_opening
    FROM (SELECT * EXCLUDE (period, amount), min(period) AS period FROM moves GROUP BY ALL)
    LEFT JOIN {monthly_balances} USING (company_id, chart_id, account, party_id, period)
), closings AS (
    SELECT company_id, chart_id, account, party_id, period,
           coalesce(amount, 0)::DECIMAL(24, 2) AS moved,
           first_opening + sum(coalesce(amount, 0)) OVER (
               PARTITION BY company_id, chart_id, account, party_id ORDER BY period) AS closing
    FROM starts
    JOIN {calendar_months} ON period >= first_month
    LEFT JOIN moves USING (company_id, chart_id, account, party_id, period)
)
SELECT company_id, chart_id, account, party_id, period,
       (closing - moved)::DECIMAL(24, 2) AS opening, moved, closing::DECIMAL(24, 2) AS closing
FROM closings
