"""Per-customer and daily score statistics."""
