SELECT regexp_replace(regexp_replace(birthDay, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g') AS shape,
       count(*) AS profiles, count(DISTINCT email) AS emails,
       count(*) FILTER (regexp_full_match(birthYear, '\d{4}')) AS usable_years,
       count(*) FILTER (regexp_full_match(birthDay, '\d{4}-\d\d-\d\d') AND birthYear != '0000'
                        AND try_cast(birthDay AS DATE) IS NOT NULL) AS real_dates,
       min(birthDay) AS example
FROM profiles
GROUP BY shape
