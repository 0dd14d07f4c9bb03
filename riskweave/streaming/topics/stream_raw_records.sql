SELECT topic, partition_id, record_offset, key_text AS key, value_text AS value FROM record_texts
