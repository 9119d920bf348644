SELECT * FROM balances
WHERE regexp_full_match(account, '[0-9]+')
  AND TRY_CAST(account AS BIGINT) BETWEEN 2519 AND 251905059999
