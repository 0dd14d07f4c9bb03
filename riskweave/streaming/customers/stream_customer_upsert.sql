WITH winners AS (
    SELECT email, customerName, phone, birthDay, record_ts, record_order FROM newest_profiles
    UNION ALL BY NAME
    SELECT * FROM snapshot_profiles ANTI JOIN profiles USING (email)
)
SELECT email, customerName, phone, birthDay, record_ts AS updated_ts
FROM winners
WHERE NOT EXISTS (
    SELECT 1 FROM removals
    WHERE removals.email = winners.email AND removals.birthDay = winners.birthDay
      AND removals.customerName IS NOT DISTINCT FROM winners.customerName
      AND removals.phone IS NOT DISTINCT FROM winners.phone
      AND (winners.record_ts IS NULL OR removals.record_order > winners.record_order)
)
