WITH profiled AS (
    SELECT 'movements' AS source_table,
           ['company_id', 'chart_id', 'account', 'party_id', 'period', 'amount'] AS names
    UNION ALL
    SELECT 'balances',
           ['company_id', 'chart_id', 'account', 'party_id', 'period', 'opening', 'closing']
), texts AS (
    SELECT 'movements' AS source_table, 1 AS weight,
           [company_id::TEXT, chart_id::TEXT, account, party_id::TEXT, period::TEXT, amount::TEXT]
               AS cells
    FROM movements
    UNION ALL
    SELECT 'balances', 1,
           [company_id::TEXT, chart_id::TEXT, account, party_id::TEXT, period::TEXT,
            opening::TEXT, closing::TEXT]
    FROM balances
), counts AS (
    SELECT source_table, column_name, value, count(weight) AS times
    FROM (SELECT source_table, weight, unnest(names) AS column_name, unnest(cells) AS value
          FROM profiled LEFT JOIN texts USING (source_table))
    GROUP BY ALL
)
SELECT source_table, column_name, sum(times)::BIGINT AS row_count,
       sum(if(value IS NULL, times, 0))::BIGINT AS null_count, count(value) AS distinct_count,
       first(value ORDER BY value IS NULL, times DESC, value) AS top_value,
       max(if(value IS NULL, 0, times)) AS top_count
FROM counts
GROUP BY source_table, column_name
