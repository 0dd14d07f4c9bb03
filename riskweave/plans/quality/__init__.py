"""Data quality audits of producer records and how the main job processes them."""
