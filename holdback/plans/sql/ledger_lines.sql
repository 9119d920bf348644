-- The columns of a movement that the reports use.
SELECT movement_id, company_id, chart_id, account, party_id, period, amount FROM movements
