-- The tax lines outside remittances, which are the vouchers with a bank line.
SELECT * FROM {tax_lines}
WHERE voucher_id NOT IN (SELECT voucher_id FROM movements WHERE account LIKE '1110%')
