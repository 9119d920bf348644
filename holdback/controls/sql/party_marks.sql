-- Each party's tax number and name as they are compared, and its recoded type.
SELECT party_id, party_name, recoded_type,
       if(regexp_full_match(trim(party_tax_id, ' '), '[0-9]+(\.[0-9]+|-[0-9])?'),
          coalesce(nullif(ltrim(regexp_extract(party_tax_id, '[0-9]+'), '0'), ''), '0'),
          NULL) AS tax_id,
       nullif(trim(regexp_replace(upper(party_name), '[ \t\r\n]+', ' ', 'g'), ' '), '') AS name
FROM {recode_party_type}
