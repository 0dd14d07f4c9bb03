"""Variants of the score-profile join, and reports on its cardinality and unmatched records."""
