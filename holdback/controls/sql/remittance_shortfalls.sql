WITH lines AS (
    SELECT company_id, amount, month_no,
           voucher_id IN (SELECT voucher_id FROM movements WHERE account LIKE '1110%') AS pays
    FROM {tax_lines} AS line
    JOIN {calendar_months} AS months
      ON months.period = if(line.period = 202413, 202412, line.period)
    WHERE company_id IS NOT NULL AND amount IS NOT NULL
)
SELECT company_id, period, sum(if(pays, 0, -amount))::DECIMAL(24, 2) AS withheld,
       sum(if(pays, amount, 0))::DECIMAL(24, 2) AS remitted,
       (withheld - remitted)::DECIMAL(24, 2) AS shortfall
FROM lines JOIN {calendar_months} AS owed ON owed.month_no = lines.month_no - pays::INTEGER
WHERE period < 202502
GROUP BY company_id, period
HAVING withheld <> remitted
