"""Helpers shared by the tests."""

import importlib.util
import math
import re
import unicodedata
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from typing import Self
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenderflow.plans.catalog import named_queries


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def inject_failure_after(target, name: str):
    """Return a context manager that patches `target.name` to raise `Stopped` after it runs."""
    original = getattr(target, name)

    def call_then_fail(*args, **kwargs):
        original(*args, **kwargs)
        raise Stopped

    return mock.patch.object(target, name, call_then_fail)


def make_sized_dataframe(
    spark: SparkSession, records: list[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from tuples via Arrow so the planner has size statistics."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    row_dicts = [dict(zip(schema.names, record)) for record in records]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, schema))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values, sorted with nulls last."""
    return sorted(
        (value for (value,) in rows(df, name)), key=lambda value: (value is None, value)
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | list, expected: DataFrame | list, ordered=False
) -> None:
    """Assert that the rows match, including duplicates.

    Doubles are compared with a tolerance to allow for summation order, and NaN equals NaN.
    """
    left, right = (
        data if isinstance(data, list) else rows(data) for data in (actual, expected)
    )
    if not ordered:
        left = sorted(left, key=_sort_key)
        right = sorted(right, key=_sort_key)
    for row, expected_row in zip(left, right):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(left) == len(right)


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows output by Parquet scans. `df` must have been collected with AQE disabled."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    nodes = map(leaves.apply, range(leaves.size()))
    scans = [node for node in nodes if "parquet" in node.nodeName()]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@contextmanager
def recording_writes(
    plans: list[tuple[str, str]], session: SparkSession
) -> Iterator[None]:
    """While active, append the path and plan of each Parquet or CSV write by `session` to `plans`."""

    def wrap_write(write):
        def record_and_write(writer, path, *args, **kwargs):
            if writer._spark is session:
                plans.append((path, physical_plan(writer._df)))
            return write(writer, path, *args, **kwargs)

        return record_and_write

    patches = {
        name: wrap_write(getattr(DataFrameWriter, name)) for name in ("parquet", "csv")
    }
    with mock.patch.multiple(DataFrameWriter, **patches):
        yield


def run_sql(data_dir: Path, statement: str) -> pa.Table:
    """Run a SQL statement using in-process DuckDB, with a view for each table in `data_dir`."""
    with duckdb.connect() as connection:
        for table_path in data_dir.glob("*.parquet"):
            source = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(source)).create_view(table_path.stem)
        return pa.table(connection.sql(statement))


def load_reference_sql() -> dict[str, str]:
    """Return the reference SQL by query name, omitting queries that have none."""
    sql_by_name = {}
    for name, query in named_queries().items():
        module = f"{query.__module__}_sql"
        if importlib.util.find_spec(module):
            sql_by_name[name] = getattr(
                importlib.import_module(module), name.upper(), None
            )
    return {name: statement for name, statement in sql_by_name.items() if statement}


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*(values.to_pylist() for values in table.columns)))


@dataclass(frozen=True)
class QueryResult:
    """A named query's result, physical plan and input data directory."""

    table: pa.Table
    plan: str
    data_dir: Path

    @classmethod
    def of(cls, df: DataFrame, data_dir: Path) -> Self:
        return cls(plan=physical_plan(df), table=df.toArrow(), data_dir=data_dir)

    @property
    def rows(self) -> list[tuple]:
        return arrow_to_tuples(self.table)

    def sql(self, statement: str) -> list[tuple]:
        return arrow_to_tuples(run_sql(self.data_dir, statement))

    def assert_matches_sql(self, statement: str, ordered: bool = False) -> None:
        """Assert that column names, types and rows match the result of a DuckDB statement."""
        expected = run_sql(self.data_dir, statement)
        assert self.table.schema.names == expected.schema.names
        assert self.table.schema.types == expected.schema.types
        assert_same_rows(self.rows, arrow_to_tuples(expected), ordered)


def parametrize_queries(*names: str, on: tuple[str, ...] = ("sample", "odd", "empty")):
    """Parametrize a test by named query and dataset, passing each result as `outcome`."""
    cases = [(name, dataset) for name in names for dataset in on]
    return pytest.mark.parametrize("outcome", cases, ids="-".join, indirect=True)


def fold(text: str | None) -> str:
    """Strip accents using Python's NFKD normalization."""
    decomposed = unicodedata.normalize("NFKD", text or "")
    return decomposed.translate(
        {ord(char): None for char in decomposed if unicodedata.combining(char)}
    )


def word_set(text: str | None) -> frozenset[str]:
    """Return the distinct words in a description, computed without Spark."""
    return frozenset(
        re.findall("[a-z]{3,}", fold(re.sub("<[^>]+>", " ", text or "")).lower())
    )


def connected_components(memberships) -> dict:
    """Map each member to its connected component by merging sets from (group, member) pairs."""
    components = {member: {member} for _, member in memberships}
    representatives = {}
    for group, member in memberships:
        if group is not None:
            larger = components[representatives.setdefault(group, member)]
            smaller = components[member]
            if larger is not smaller:
                smaller, larger = sorted((smaller, larger), key=len)
                larger |= smaller
                components.update(dict.fromkeys(smaller, larger))
    return components
