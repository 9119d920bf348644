WITH lines AS (
    SELECT *, sum(greatest(amount, 0)) OVER subaccount AS debits,
           sum(greatest(-amount, 0)) OVER (subaccount ORDER BY posted_at, movement_id) AS owed
    FROM {keyed_tax_lines}
    WHERE posted_at < TIMESTAMPTZ '2025-03-01 00:00:00+00'
    WINDOW subaccount AS (PARTITION BY company_id, chart_id, account, party_id)
)
SELECT movement_id, company_id, chart_id, account, party_id, -amount AS withheld,
       least(-amount, owed - greatest(debits + coalesce(opening, 0), 0))::DECIMAL(18, 2)
           AS open_amount,
       (DATE '2025-03-01' - (posted_at AT TIME ZONE 'UTC')::DATE)::INTEGER AS age_days
FROM lines
LEFT JOIN (SELECT * FROM {monthly_balances} WHERE period = 202401)
    USING (company_id, chart_id, account, party_id)
WHERE amount < 0 AND open_amount > 0
