SELECT birthYear, sum(owed)::BIGINT AS expected, sum(found)::BIGINT AS published,
       sum(greatest(owed - found, 0))::BIGINT AS missing,
       sum(greatest(found - owed, 0))::BIGINT AS surplus
FROM (
    SELECT birthYear, count_if(is_pair) AS owed, count_if(NOT is_pair) AS found
    FROM (
        SELECT email, birthYear, customer, score, true AS is_pair FROM pairs
        UNION ALL
        SELECT email, birthYear, customer, score, false FROM delivered
    )
    GROUP BY email, birthYear, customer, score
)
GROUP BY birthYear
