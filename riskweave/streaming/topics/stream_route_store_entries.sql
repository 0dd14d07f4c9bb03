SELECT partition_id, record_offset, entry_index,
       coalesce(nullif(split_part(store_key, ':', 1), ''), 'unknown') AS family,
       store_key AS set_name, text AS member, number AS score
FROM entries JOIN envelopes USING (record_order)
