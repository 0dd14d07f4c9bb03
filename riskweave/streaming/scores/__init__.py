"""Aggregations, alerts and predictions on the risk score stream."""
