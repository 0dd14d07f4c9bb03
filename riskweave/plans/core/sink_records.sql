SELECT key, value FROM published
