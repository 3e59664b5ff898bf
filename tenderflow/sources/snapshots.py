"""Readers for snapshots and other Parquet tables, using their stored schema."""

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, date_from_unix_date, floor, lit
from pyspark.sql.types import StructType

from tenderflow.errors import InputError
from tenderflow.schema import DATE_COLUMNS, ROW_NO
from tenderflow.sources import files

# Temporary paths that downloaders, `hdfs dfs -put` and Spark create while a write is in progress.
IN_PROGRESS_GLOB = "{*.partial,*.part,*.tmp,*._COPYING_,_temporary}"

# Maximum number of files for which row offsets are broadcast (tens of megabytes).
MAX_BROADCAST_FILES = 200_000

_NANOSECONDS_PER_DAY = 86_400 * 10**9


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(1).select(*columns).limit(0)


def read_parquet(
    spark: SparkSession, *paths: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read Parquet from literal paths, escaping brackets and other glob characters."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*map(files.escape_glob, paths))


def require_columns(df: DataFrame, required: Sequence[str], label: str) -> DataFrame:
    """Return `df`, or raise an InputError listing all missing required columns."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise InputError(f"{label} lacks the required column(s): {', '.join(missing)}")
    return df


def _with_nanoseconds_as_dates(df: DataFrame) -> DataFrame:
    """Restore dates that pandas stored as nanosecond timestamps.

    Spark reads those only as longs, and only with `spark.sql.legacy.parquet.nanosAsLong`.
    """
    date_columns = {
        name: date_from_unix_date(floor(col(name) / _NANOSECONDS_PER_DAY).cast("int"))
        for name, dtype in df.dtypes
        if name in DATE_COLUMNS and dtype == "bigint"
    }
    return df.withColumns(date_columns) if date_columns else df


def scan_table(
    spark: SparkSession, path: str, label: str = "Table", required: Sequence[str] = ()
) -> DataFrame:
    """Read a Parquet file or directory.

    Raise an InputError if it is missing, partially written, unreadable or lacks required columns.
    """
    if not files.is_file(spark, path):
        if not files.exists(spark, path):
            raise InputError(f"{label} not found: {path}")
        if files.glob_paths(spark, path, IN_PROGRESS_GLOB):
            raise InputError(f"{label} has not landed completely: {path}")
    try:
        df = read_parquet(spark, path)
    except (PySparkException, Py4JJavaError) as error:
        raise InputError(
            f"{label} is empty, cut short or otherwise unreadable: {path}"
        ) from error
    return require_columns(_with_nanoseconds_as_dates(df), required, f"{label} {path}")


def with_row_numbers(df: DataFrame) -> DataFrame:
    """Add 1-based row numbers to an untransformed Parquet scan, by file path and row index."""
    position = col("_metadata.row_index") + 1
    file_count = len(df.inputFiles())
    if file_count == 1:
        return df.select(position.alias(ROW_NO), "*")

    file_path = col("_metadata.file_path").alias("_file")
    row_offset = F.sum("count").over(Window.orderBy("_file")) - col("count")
    offsets = df.groupBy(file_path).count().select("_file", row_offset.alias("_offset"))
    if file_count <= MAX_BROADCAST_FILES:
        offsets = broadcast(offsets)
    return (
        df.select(position.alias(ROW_NO), "*", file_path)
        .join(offsets, "_file")
        .withColumn(ROW_NO, col(ROW_NO) + col("_offset"))
        .drop("_file", "_offset")
    )


def scan_snapshot(
    spark: SparkSession, path: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read a fully landed raw snapshot.

    Deduplication keeps each contract's first row, but DataFrames are unordered, so `row_no` is
    derived from file order if the snapshot lacks that column.
    """
    snapshot = scan_table(spark, path, "Snapshot", required)
    return snapshot if ROW_NO in snapshot.columns else with_row_numbers(snapshot)
