"""Operators that turn a raw corpus into training data for language models.

A documents table has `doc_id` and `text` columns. All operators handle edge cases the same way:

* Null text is treated as an empty string, and text is never truncated.
* Null IDs are allowed and sort last. Rows with the same ID but different text are distinct
  documents; their order is arbitrary but deterministic.
* Rows with the same ID and text are duplicates of one document and all get the same result.
* Other columns are never read, regardless of their names. Filters pass them through unchanged.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
