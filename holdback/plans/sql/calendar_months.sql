-- The months of the period range, numbered from 0.
SELECT month_no, CAST(202401 + month_no // 12 * 100 + month_no % 12 AS INTEGER) AS period
FROM range(14) AS numbers(month_no)
