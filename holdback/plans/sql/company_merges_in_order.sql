WITH pooled AS (
    SELECT company_id, if(regexp_matches(company_name, 'POOLED'), 105, company_id) AS id_1,
           if(id_1 = 105, 'TRUST MERGED', company_name) AS name_1
    FROM companies
), escrows AS (
    SELECT company_id, if(regexp_matches(name_1, '^TRUST ESCROW'), 104, id_1) AS id_2,
           if(id_2 = 104, 'TRUST ESCROWS', name_1) AS name_2
    FROM pooled
), stages AS (
    SELECT company_id, if(regexp_matches(name_2, 'STAGE [0-9]'), 103, id_2) AS merged_id,
           if(merged_id = 103, 'TRUST STAGES', name_2) AS merged_name
    FROM escrows
), own AS (
    SELECT company_id, period, merged_id, merged_name, sum(closing)::DECIMAL(24, 2) AS closing
    FROM balances JOIN stages USING (company_id)
    WHERE account LIKE '2519%' AND period IS NOT NULL AND balances.closing IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(closing) OVER (PARTITION BY merged_id, period))::DECIMAL(24, 2) AS merged_closing
FROM own
