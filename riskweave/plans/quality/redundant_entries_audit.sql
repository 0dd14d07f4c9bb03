WITH lists AS (
    SELECT partition_id, record_offset,
           coalesce([entry ->> 'element' FOR entry IN json_extract(entry_list, '$[*]')], []) AS one,
           coalesce([entry ->> 'element' FOR entry IN json_extract(twin_list, '$[*]')], []) AS twin
    FROM envelopes
)
SELECT partition_id, record_offset, len(one)::INTEGER AS entries, len(twin)::INTEGER AS twin_entries,
       [n FOR n IN range(len(one) + 1) IF one[:n + 1] IS DISTINCT FROM twin[:n + 1]][1]::INTEGER
           AS first_difference
FROM lists
WHERE one IS DISTINCT FROM twin
