"""Batch jobs and reports over the full topic history."""
