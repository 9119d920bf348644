SELECT *, 110::BIGINT AS company_id, 'TRUST PAYABLES' AS company_name,
       0::DECIMAL(18, 2) AS opening, 202501 AS period, 14::BIGINT AS chart_id
FROM payables
