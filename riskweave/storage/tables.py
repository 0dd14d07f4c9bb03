"""Parquet tables with exactly-once streaming writes, implemented without a table format.

A table is a directory of numbered parts, each a new subdirectory created by one Spark write. A part
is committed once Spark writes its _SUCCESS marker, so readers never see a partial batch, and a
batch replayed after a restart is skipped. Parts are immutable. Each table supports a single writer.
"""

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from riskweave.session import FILE_SETTINGS, default_settings
from riskweave.storage.files import Location

# Maximum number of keys to push down as a filter for Parquet page skipping. Larger key sets use a
# full scan, because their predicate would be too large for Spark to compile.
LOOKUP_KEYS = 512

_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}
_KEY_HASH_FIELD = StructField("key_hash", LongType())


class _Part(NamedTuple):
    """One write of batch or version `number`. Supersedes directly preceding lower-level parts."""

    number: int
    level: int
    attempt: str

    @property
    def folder(self) -> str:
        return f"batch_{self.number}_{self.level}_{self.attempt}"


class _Table:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = self._stored_schema = StructType.fromDDL(schema)
        self._options = _SUCCESS_MARKER_OPTIONS
        self._location = Location(spark, path)
        self._own_parts: list[_Part] = []

    def _listed(self) -> list[_Part]:
        """List the committed parts in sorted order."""
        markers = self._location.glob(f"batch_*/{_SUCCESS_MARKER}")
        names = (marker.parent.name.split("_") for marker in markers)
        return sorted(
            _Part(int(number), int(level), attempt)
            for _, number, level, attempt in names
        )

    def _write(self, df: DataFrame, number: int, level: int = 0) -> _Part:
        part = _Part(number, level, uuid.uuid4().hex)
        writer = self._arranged(df.select(*self.schema.names)).write.options(
            **self._options
        )
        with default_settings(df.sparkSession, FILE_SETTINGS):
            writer.parquet(f"{self.path}/{part.folder}")
        self._own_parts.append(part)
        return part

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df

    def _read(self, parts: Sequence[_Part]) -> DataFrame:
        if parts:
            paths = (f"{self.path}/{part.folder}" for part in parts)
            return self.spark.read.schema(self._stored_schema).parquet(*paths)
        # The optimizer treats limit(0) as an empty relation and prunes joins and unions with it.
        nulls = (
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in self._stored_schema
        )
        return self.spark.range(1).select(*nulls).limit(0)

    def _remove_own(self, keep: Sequence[_Part]) -> None:
        """Delete parts written by this instance, except `keep`. Parts from earlier runs remain."""
        for part in [part for part in self._own_parts if part not in keep]:
            self._location.remove_own(part.folder)
            self._own_parts.remove(part)


class VersionedTable(_Table):
    """A table replaced in full on each write. Retains the previous version for active readers."""

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Write a new version. Defaults to the next number; streaming jobs pass the batch ID."""
        previous = self._listed()[-1:]
        latest_version = previous[0].number if previous else -1
        if version is None or version > latest_version:
            new_part = self._write(
                df, latest_version + 1 if version is None else version
            )
            self._remove_own(keep=[*previous, new_part])

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version (below `before`, if given), or no rows if none exists."""
        return self._read(_get_parts_before(self._listed(), before)[-1:])


class _BatchTable(_Table):
    """Base class for tables written batch by batch, with tiered compaction.

    Before a batch is added, any `fan_in` parts at one level are compacted into one part at the next
    level. Part count and write amplification therefore grow logarithmically with the number of
    batches. A writer adding consecutive batches only lists the directory for the first one.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, fan_in: int | None):
        super().__init__(spark, path, schema)
        self.fan_in = fan_in
        self._written: list[_Part] = []

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed."""
        return any(part.number >= batch_id for part in self._current(batch_id))

    def next_batch(self) -> int:
        """Return the next batch ID, for non-streaming writes."""
        return max((part.number + 1 for part in self._current()), default=0)

    def _add(self, df: DataFrame, batch_id: int) -> None:
        if self.has_batch(batch_id):
            return
        parts = self._current(batch_id)
        # Superseded parts are retained until the next compaction so active readers can finish.
        if self._is_due(parts):
            self._remove_own(keep=parts)
        while self._is_due(parts):
            compacted_df = self._combined(self._read(parts[-self.fan_in :]))
            latest = parts[-1]
            parts = [
                *parts[: -self.fan_in],
                self._write(compacted_df, latest.number, latest.level + 1),
            ]
        self._written = [*parts, self._write(df, batch_id)]

    def _combined(self, df: DataFrame) -> DataFrame:
        return df

    def _is_due(self, parts: Sequence[_Part]) -> bool:
        return sum(part.level == parts[-1].level for part in parts) == self.fan_in

    def _current(self, before: int | None = None) -> list[_Part]:
        """Return the active parts, oldest first: all of them, or at least those below `before`."""
        if (
            before is not None
            and self._written
            and self._written[-1].number >= before - 1
        ):
            return self._written
        parts = []
        for part in self._listed():
            while parts and (
                parts[-1].level < part.level or parts[-1].number == part.number
            ):
                parts.pop()
            parts.append(part)
        return parts


class AppendTable(_BatchTable):
    """An append-only table. Filters on the `sorted_by` column read only matching Parquet pages."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        sorted_by: str | None = None,
        fan_in: int | None = 16,
    ):
        super().__init__(spark, path, schema, fan_in)
        self.sorted_by = sorted_by
        if sorted_by:
            self._options = _SUCCESS_MARKER_OPTIONS | _SMALL_PAGE_OPTIONS

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, skipping it if it has already been committed."""
        self._add(df, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or exclude the latest one by passing its ID as `before`."""
        return self._read(_get_parts_before(self._current(before), before))

    def stream(self) -> DataFrame:
        """Stream the batches committed so far. A restarted job reads only unprocessed batches.

        Requires `fan_in=None`, because a compacted part would be treated as new data.
        """
        folders = ",".join(part.folder for part in self._current()) or "none"
        return self.spark.readStream.schema(self.schema).parquet(
            f"{self.path}/{{{folders}}}"
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        return (
            df.orderBy(self.sorted_by, F.xxhash64(*df.columns))
            if self.sorted_by
            else df
        )


class MergedTable(_BatchTable):
    """A merge-on-read table that upserts by key without rewriting other rows.

    `merge` reduces rows with the table's schema to one per key, and must be associative: merging
    at once or in stages must give the same result. Each batch stores its own merged rows, and reads
    merge across parts. With `looked_up_by`, parts are sorted by the hash of that column, so a point
    lookup reads one page per part regardless of table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        looked_up_by: str | None = None,
        fan_in: int = 8,
    ):
        super().__init__(spark, path, schema, fan_in)
        self.merge = merge
        self.looked_up_by = looked_up_by
        if looked_up_by:
            self._stored_schema = StructType([*self.schema, _KEY_HASH_FIELD])
            self._options = _SUCCESS_MARKER_OPTIONS | _SMALL_PAGE_OPTIONS

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, skipping it if it has already been committed."""
        self._add(self.merge(df), batch_id)

    def changes(self, batch_id: int) -> DataFrame:
        """Return only the merged rows of `batch_id`, which must be the latest batch."""
        batch_parts = [
            part for part in self._current(batch_id + 1) if part.number == batch_id
        ]
        return self._read(batch_parts).select(*self.schema.names)

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or exclude the latest batch by passing its ID as `before`.

        If `keys` is given, return only the rows that match its `looked_up_by` column.
        """
        parts = _get_parts_before(self._current(before), before)
        df = self._read(parts)
        if keys is not None and parts:
            distinct_keys_df = keys.select(self.looked_up_by).distinct()
            hashes = distinct_keys_df.select(F.xxhash64("*")).take(LOOKUP_KEYS + 1)
            if len(hashes) <= LOOKUP_KEYS:
                df = df.filter(
                    _build_or_predicate(
                        [
                            f"{_KEY_HASH_FIELD.name} = {key_hash}"
                            for (key_hash,) in hashes
                        ]
                    )
                )
            df = df.join(distinct_keys_df, self.looked_up_by, "left_semi")
        return (self._combined(df) if len(parts) > 1 else df).select(*self.schema.names)

    def _combined(self, df: DataFrame) -> DataFrame:
        return self.merge(df.select(*self.schema.names))

    def _arranged(self, df: DataFrame) -> DataFrame:
        if not self.looked_up_by:
            return df
        hashed_df = df.withColumn(_KEY_HASH_FIELD.name, F.xxhash64(self.looked_up_by))
        return hashed_df.orderBy(_KEY_HASH_FIELD.name, F.xxhash64(*self.schema.names))


def _get_parts_before(parts: Sequence[_Part], number: int | None) -> list[_Part]:
    return [part for part in parts if number is None or part.number < number]


def _build_or_predicate(conditions: Sequence[str]) -> str:
    """Build a balanced OR tree, since a long IN list is pushed down only as a min/max range."""
    if len(conditions) < 2:
        return conditions[0] if conditions else "false"
    middle = len(conditions) // 2
    return f"({_build_or_predicate(conditions[:middle])} OR {_build_or_predicate(conditions[middle:])})"
