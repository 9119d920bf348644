-- One opening and closing per withholding subaccount and calendar month.
SELECT company_id, chart_id, account, party_id, period, month_no,
       max(opening) AS opening, max(closing) AS closing
FROM {keyed_tax_balances} JOIN {calendar_months} USING (period)
GROUP BY ALL
