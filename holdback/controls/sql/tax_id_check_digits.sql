WITH latest AS (
    SELECT party_id, trim(check_digit, ' ') AS on_form FROM party_tax_forms WHERE on_form <> ''
    QUALIFY row_number() OVER (PARTITION BY party_id ORDER BY received_at DESC, form_id DESC) = 1
), weighed AS (
    SELECT *, regexp_extract(
               party_tax_id, '^ *([0-9]{1,15})(?:\.[0-9]+|-([0-9]))? *$', ['digits', 'appended']
           ) AS parts,
           list_sum(list_transform(
               range(1, length(parts['digits']) + 1),
               lambda place: reverse(parts['digits'])[place]::INT
                   * [3, 7, 13, 17, 19, 23, 29, 37, 41, 43, 47, 53, 59, 67, 71][place]
           )) % 11 AS remainder
    FROM parties
), certified AS (
    SELECT party_id, count(DISTINCT company_id) AS companies
    FROM {withholding_certificates} GROUP BY party_id
)
SELECT party_id, party_tax_id, party_name,
       coalesce(on_form, nullif(parts['appended'], '')) AS stated_digit,
       if(remainder < 2, remainder, 11 - remainder)::INT AS expected_digit,
       coalesce(companies, 0) AS certificate_count
FROM weighed LEFT JOIN latest USING (party_id) LEFT JOIN certified USING (party_id)
WHERE stated_digit IS NOT NULL AND stated_digit IS DISTINCT FROM expected_digit::VARCHAR
