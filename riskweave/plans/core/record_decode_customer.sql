SELECT key_text AS key, value_text AS value FROM record_texts WHERE topic = 'store_changes'
