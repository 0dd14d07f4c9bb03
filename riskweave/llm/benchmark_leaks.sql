WITH worded AS (
    SELECT *, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (
        SELECT true AS is_item, item_id AS id, text FROM benchmark
        UNION ALL
        SELECT false, doc_id, text FROM documents
    )
),
widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM worded WHERE is_item AND len(words) > 0
),
shingles AS (
    SELECT is_item, id, len(own) AS size, unnest(own) AS shingle
    FROM (
        SELECT is_item, id, list_distinct(list_transform(range(len(words) - width + 1),
                   lambda n: array_to_string(words[n + 1:n + width], ' '))) AS own
        FROM worded JOIN widths ON len(words) >= width
        WHERE NOT is_item OR width = least(len(words), 5)
    )
)
SELECT document.id AS doc_id, item.id AS item_id, count(*) AS shared_shingles,
       item.size AS item_shingles, count(*) / item.size AS containment
FROM shingles AS document JOIN shingles AS item USING (shingle)
WHERE item.is_item AND NOT document.is_item
GROUP BY document.id, item.id, item.size
HAVING 100 * count(*) >= 80 * item.size
