SELECT filer_tax_id, period, concept, coalesce(party_class, 'OTHER') AS party_class,
       count(*) AS row_count, count(*) - count(balance) AS open_rows,
       round_even(coalesce(sum(base), 0), -3)::BIGINT AS base,
       round_even(coalesce(sum(withheld), 0), -3)::BIGINT AS withheld
FROM {detail_all_periods} LEFT JOIN {party_classes} USING (party_type)
GROUP BY ALL
