"""A merge-on-read Parquet table that supports upserts by key without a full rewrite.

Each upsert is a numbered commit in its own directory, visible once Spark has finished writing it.
Readers deduplicate by key in precedence order. An upsert therefore writes only its own rows, an
interrupted one is invisible, and retries are idempotent.

Rows are sorted by key, so lookups can use Parquet's page index to skip irrelevant pages.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit
from pyspark.sql.types import LongType, StructField, StructType

from tenderflow.errors import InputError
from tenderflow.operators.ranking import Order, first_per_group
from tenderflow.sources import files
from tenderflow.sources.snapshots import empty_dataframe, read_parquet

# Tiered compaction: every 16 commits are merged into one directory, every 16 of those again, and so
# on. Readers open few directories, and write amplification is only logarithmic.
MERGE_FACTOR = 16

# Maximum number of lookup keys to broadcast (tens of megabytes).
MAX_BROADCAST_KEYS = 1_000_000

# Maximum number of keys to push down individually; each one reads a page of PAGE_ROWS rows.
MAX_PUSHED_KEYS = 1000
PAGE_ROWS = 512

_COMMIT = "_commit"
_FOLDER_NAME = re.compile(rf"commits-(\d+)-(\d+)/{files.SUCCESS_MARKER}$")


class _CommitRange(NamedTuple):
    """The inclusive range of commits stored in one directory."""

    first: int
    last: int


def _build_key_filter(key: Column, values: Sequence) -> Column:
    """Build a binary search predicate over sorted values.

    With a long IN list, Parquet would skip pages using only the list's minimum and maximum.
    """
    if len(values) <= 8:
        return key.isin(*values)
    lower = values[: len(values) // 2]
    upper = values[len(values) // 2 :]
    return (key < upper[0]) & _build_key_filter(key, lower) | (
        key >= upper[0]
    ) & _build_key_filter(key, upper)


class KeyedTable:
    """A table at `path`, deduplicated by `keys`.

    The first row in `precedence` order is kept; by default, or on a tie, the row from the latest
    commit. Commit 0 is reserved for a large initial load and is never compacted. If `schema` is
    omitted, the stored schema is used. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str | None = None,
        precedence: Order = (),
        merge_factor: int = MERGE_FACTOR,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._precedence = [*precedence, desc(_COMMIT)]
        self._merge_factor = merge_factor

    def last_commit(self) -> int | None:
        """Return the ID of the latest completed commit, or None if there is none."""
        return max((span.last for span in self._finished()), default=None)

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state just before commit `before`.

        `only` filters the result by key and must hold distinct values of the leading key columns.
        """
        spans = self._live(before)
        df = self._scan(spans)
        if only is not None and spans:
            df = self._narrow(df, only)
        return (self._winners(df) if len(spans) > 1 else df).drop(_COMMIT)

    def commit(self, commit_id: int, df: DataFrame) -> DataFrame:
        """Upsert `df` (one row per key) unless the commit exists; return the commit's rows."""
        self.schema = self.schema or df.schema
        commit_col = lit(commit_id).cast("bigint").alias(_COMMIT)
        commit_span, *compactions = self._spans_ending_at(commit_id)
        commit_df = df.select(*self.schema.names, commit_col)
        sort_by = commit_df.sortWithinPartitions if commit_id else commit_df.orderBy
        self._write_once(commit_span, sort_by(*self.keys))
        for target in compactions:
            sources = [
                span for span in self._live(commit_id + 1) if span.first >= target.first
            ]
            self._write_once(
                target, self._winners(self._scan(sources)).orderBy(*self.keys)
            )
        return self._scan([commit_span]).drop(_COMMIT)

    def superseded_folders(self) -> list[str]:
        """List directories that no new reader or retry needs. A retention job may delete them."""
        retained = {*self._live(), *self._live(self.last_commit())}
        return [self._folder(span) for span in self._finished() if span not in retained]

    def _folder(self, span: _CommitRange) -> str:
        return files.join(self.path, f"commits-{span.first:09d}-{span.last:09d}")

    def _finished(self) -> list[_CommitRange]:
        markers = files.glob_paths(
            self.spark, self.path, f"commits-*/{files.SUCCESS_MARKER}"
        )
        return [
            _CommitRange(*map(int, _FOLDER_NAME.search(path).groups()))
            for path in markers
        ]

    def _is_finished(self, span: _CommitRange) -> bool:
        return files.is_committed(self.spark, self._folder(span))

    def _spans_ending_at(self, commit_id: int) -> list[_CommitRange]:
        """Return a commit's own range, then the compaction ranges it completes, smallest first."""
        spans = [_CommitRange(commit_id, commit_id)]
        width = self._merge_factor
        while commit_id and commit_id % width == 0:
            spans.append(_CommitRange(commit_id - width + 1, commit_id))
            width *= self._merge_factor
        return spans

    def _live(self, before: int | None = None) -> list[_CommitRange]:
        """Return the fewest completed ranges that cover every commit below `before`.

        Directories are looked up by name, so micro-batches don't slow down as history grows.
        """
        live = []
        commit_id = (self.last_commit() or 0) if before is None else before - 1
        while commit_id >= 0:
            completed = list(
                filter(self._is_finished, self._spans_ending_at(commit_id))
            )
            live += completed[-1:]
            commit_id = (completed[-1].first if completed else commit_id) - 1
        return live

    def _scan(self, spans: Sequence[_CommitRange]) -> DataFrame:
        if self.schema is None:
            if not spans:
                raise InputError(f"Table not found: {self.path}")
            self.schema = (
                read_parquet(self.spark, self._folder(spans[0])).drop(_COMMIT).schema
            )
        stored_schema = StructType([*self.schema, StructField(_COMMIT, LongType())])
        if not spans:
            return empty_dataframe(self.spark, stored_schema)
        return read_parquet(self.spark, *map(self._folder, spans), schema=stored_schema)

    def _narrow(self, df: DataFrame, only: DataFrame) -> DataFrame:
        """Filter `df` to the keys in `only`, avoiding a shuffle if they can be broadcast.

        Small key sets are pushed down individually; larger ones as a min/max range filter.
        """
        join_keys = [key for key in self.keys if key in only.columns]
        keys_df, leading_key = only.select(*join_keys), col(join_keys[0])
        low, high, count = keys_df.agg(
            F.min(leading_key), F.max(leading_key), F.count("*")
        ).first()
        if count <= MAX_PUSHED_KEYS:
            predicate = _build_key_filter(
                leading_key, sorted({row[0] for row in keys_df.collect()} - {None})
            )
        else:
            predicate = leading_key.between(low, high)
        if count <= MAX_BROADCAST_KEYS:
            keys_df = broadcast(keys_df)
        return df.filter(predicate).join(keys_df, join_keys, "left_semi")

    def _winners(self, df: DataFrame) -> DataFrame:
        return first_per_group(df, self.keys, self._precedence)

    def _write_once(self, span: _CommitRange, df: DataFrame) -> None:
        if not self._is_finished(span):
            writer = df.write.mode("overwrite").option(
                "parquet.page.row.count.limit", PAGE_ROWS
            )
            writer.parquet(self._folder(span))
