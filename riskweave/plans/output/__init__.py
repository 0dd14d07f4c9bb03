"""Validation and backfill of the main job's published output."""
