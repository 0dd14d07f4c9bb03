"""Reference implementations of the queries in DuckDB SQL.

A query's reference SQL lives in `<query name>.sql` next to its module. It is written for clarity
rather than scale and shares no code with the query, so the tests can compare their results.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_DECODED_TOPICS_PATH = Path(__file__).parent / "operators" / "decoded_topics.sql"


def sql_definition(query: Callable) -> str | None:
    """Return the query's full reference SQL over the input table views, or None if it has none."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return with_decoded_topics(path.read_text("utf-8")) if path.exists() else None


def with_decoded_topics(statement: str) -> str:
    """Prepend the shared CTEs, such as `profiles` and `readings`, to a SQL statement."""
    return f"{_DECODED_TOPICS_PATH.read_text('utf-8')}SELECT * FROM (\n{statement}\n)"
