SELECT 'detail' AS report, * FROM {withholding_detail}
UNION ALL BY NAME
SELECT 'summary' AS report, * FROM {company_summary}
