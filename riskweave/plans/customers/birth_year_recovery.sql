WITH candidates AS (
    SELECT *, list_filter(regexp_extract_all(birthDay, '[0-9]+'), lambda run: length(run) = 4) AS runs
    FROM (
        SELECT email, birthDay, record_order, 1 AS rank, 'birthday' AS source FROM newest_profiles
        UNION ALL SELECT email, birthDay, record_order, 2, 'earlier_profile' FROM profiles
        UNION ALL SELECT email, birthDay, NULL, 3, 'snapshot' FROM snapshot_profiles
    )
),
best AS (
    SELECT email, runs[1]::INTEGER AS found_year, source FROM candidates
    WHERE len(runs) = 1
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY rank, record_order DESC) = 1
)
SELECT email, birthDay, found_year AS birth_year, coalesce(source, 'none') AS source
FROM newest_profiles LEFT JOIN best USING (email)
WHERE newest_profiles.birth_year IS NULL
