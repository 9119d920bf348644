WITH claimed AS (
    SELECT account, coalesce(sum(amount), 0)::DECIMAL(24, 2) AS payables_amount
    FROM {normalized_payables} WHERE account LIKE '2519%' GROUP BY account
), booked AS (
    SELECT account, coalesce(-sum(closing), 0)::DECIMAL(24, 2) AS ledger_amount
    FROM balances
    WHERE account LIKE '2519%' AND company_id = 110 AND chart_id = 14 AND period = 202501
    GROUP BY account
)
SELECT account, payables_amount, ledger_amount,
       (coalesce(payables_amount, 0) - coalesce(ledger_amount, 0))::DECIMAL(24, 2) AS difference,
       CASE WHEN ledger_amount IS NULL THEN 'payables_only'
            WHEN payables_amount IS NULL THEN 'ledger_only'
            WHEN difference = 0 THEN 'agrees' ELSE 'differs' END AS status
FROM claimed FULL JOIN booked USING (account)
