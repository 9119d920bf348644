WITH digits AS (
    SELECT company_id, count(*) AS line_count,
           histogram(regexp_extract(amount::TEXT, '[1-9]')::INTEGER) AS seen
    FROM {tax_lines}
    WHERE amount < 0 AND company_id IS NOT NULL
    GROUP BY company_id
    HAVING count(*) >= 110
), gaps AS (
    SELECT *, line_count * log10(1 + 1 / digit) AS due,
           (coalesce(seen[digit], 0) - due) / sqrt(due) AS gap
    FROM (SELECT *, unnest(range(1, 10))::INTEGER AS digit FROM digits)
)
SELECT company_id, line_count, round(sum(gap * gap), 3) AS chi_square,
       max_by(digit, gap) AS excess_digit
FROM gaps
GROUP BY company_id, line_count
