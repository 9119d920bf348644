SELECT 'ledger' AS source, * FROM {withholding_detail}
UNION ALL
SELECT 'payables', detail.*, concept || ' ' || party_class
FROM {payables_detail} AS detail LEFT JOIN {party_classes} USING (party_type)
