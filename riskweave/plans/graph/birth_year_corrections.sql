SELECT email, pairs.birthYear AS stale_year, newest_profiles.birthYear AS current_year,
       count(*) AS stale_rows, max(profile_ts) AS last_written_ts
FROM pairs JOIN newest_profiles USING (email)
WHERE pairs.birthYear != newest_profiles.birthYear
GROUP BY ALL
