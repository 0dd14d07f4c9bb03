SELECT customer AS key, *
FROM (
    SELECT email, birthYear, customer, score FROM pairs
    EXCEPT ALL
    SELECT email, birthYear, customer, score FROM delivered
)
