-- Walks each run of equal amounts line by line, keeping a stack of the uncancelled withholdings.
WITH RECURSIVE lines AS (
    SELECT *,
           dense_rank() OVER (ORDER BY company_id, chart_id, account, party_id, abs(amount)) AS run,
           row_number() OVER (PARTITION BY company_id, chart_id, account, party_id, abs(amount)
                              ORDER BY posted_at, movement_id) AS step
    FROM {unremitted_lines}
    WHERE amount <> 0 AND company_id IS NOT NULL AND chart_id IS NOT NULL AND party_id IS NOT NULL
), walk AS (
    SELECT DISTINCT run, 0::BIGINT AS step, []::BIGINT[] AS stack, NULL::BIGINT AS cancelled
    FROM lines
    UNION ALL
    SELECT lines.run, lines.step, if(amount < 0, list_prepend(movement_id, stack), stack[2:]),
           if(amount > 0, stack[1], NULL)
    FROM walk JOIN lines ON lines.run = walk.run AND lines.step = walk.step + 1
)
SELECT reversal.movement_id AS reversal_id, original.movement_id AS original_id,
       reversal.company_id, reversal.chart_id, reversal.account, reversal.party_id, reversal.amount,
       ((reversal.posted_at AT TIME ZONE 'UTC')::DATE
        - (original.posted_at AT TIME ZONE 'UTC')::DATE)::INTEGER AS days_apart,
       reversal.period IS DISTINCT FROM original.period AS other_period
FROM walk
JOIN lines AS reversal USING (run, step)
JOIN lines AS original ON original.movement_id = cancelled
