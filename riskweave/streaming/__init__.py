"""Structured Streaming jobs. Each job checkpoints its progress and resumes after a restart."""
