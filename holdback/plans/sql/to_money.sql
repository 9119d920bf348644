SELECT *, TRY_CAST(amount::VARCHAR AS DECIMAL(18, 2)) AS money FROM payables
