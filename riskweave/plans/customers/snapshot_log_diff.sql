WITH compared AS (
    SELECT email,
           CASE WHEN logged.email IS NULL THEN 'only_snapshot'
                WHEN exported.email IS NULL THEN 'only_log' END AS one_sided,
           if(one_sided IS NULL, exported.customerName IS DISTINCT FROM logged.customerName, NULL)
               AS name_changed,
           if(one_sided IS NULL, exported.phone IS DISTINCT FROM logged.phone, NULL)
               AS phone_changed,
           exported.birthDay != logged.birthDay AS birth_day_changed
    FROM snapshot_profiles AS exported FULL JOIN newest_profiles AS logged USING (email)
)
SELECT email,
       coalesce(one_sided, if(name_changed OR phone_changed OR birth_day_changed, 'changed', 'same'))
           AS status,
       name_changed, phone_changed, birth_day_changed
FROM compared
