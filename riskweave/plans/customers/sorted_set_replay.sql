WITH commands AS (
    SELECT store_key, text, record_order, entry_index,
           {'mode': coalesce(existType, ''), 'adds': coalesce(incr OR capital_incr, false),
            'score': number} AS command
    FROM entries JOIN envelopes USING (record_order)
    WHERE number IS NOT NULL
    UNION ALL
    SELECT store_key, text, record_order, NULL, {'mode': '', 'adds': false, 'score': NULL}
    FROM removals JOIN envelopes USING (record_order)
),
logs AS (
    SELECT store_key AS set_name, text AS member,
           list(command ORDER BY record_order, entry_index NULLS LAST) AS steps
    FROM commands
    WHERE store_key IS NOT NULL AND text IS NOT NULL
    GROUP BY ALL
)
SELECT set_name, member,
       list_reduce(
           steps,
           lambda held, step: {'mode': '', 'adds': false, 'score': CASE
               WHEN step.mode = 'NX' AND held.score IS NOT NULL THEN held.score
               WHEN step.mode = 'XX' AND held.score IS NULL THEN NULL
               WHEN step.adds THEN coalesce(held.score, 0) + step.score
               ELSE step.score END},
           {'mode': '', 'adds': false, 'score': NULL::DOUBLE}).score AS score
FROM logs
WHERE score IS NOT NULL
