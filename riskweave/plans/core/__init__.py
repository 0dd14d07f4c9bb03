"""Batch versions of the core jobs: each decoding step, the join, and the output table backfill."""
