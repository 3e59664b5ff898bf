"""Writers for tables, the audit report and the run summary. All overwrite existing output."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract
from pyspark.sql.types import StructType

from tenderflow.sources import files
from tenderflow.sources.snapshots import read_parquet

# Standard CSV (RFC 4180). By default Spark would escape with a backslash and trim values.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads an unquoted empty field as `nullValue`. With the default (an empty string), quoted
# empty fields would also become null, so use a sentinel that never occurs in the data.
_EMPTY_STRING_SENTINEL = chr(0xFFFF)

AUDIT_TITLE = "CLEANING REPORT: public-procurement awards"

# Human-readable report label for each cleaning audit metric.
AUDIT_CAPTIONS = {
    "rows_in": "Rows in the snapshot",
    "not_current": "Rows dropped as old versions or of unknown status",
    "duplicates": "Rows dropped as co-holders or repeats",
    "columns_kept": "Columns kept",
    "placeholder_dates": "Placeholder dates blanked",
    "out_of_range_amounts": "Implausible amounts blanked",
    "rows_out": "Contracts in the clean table",
    "percent_kept": "Percent of the rows kept",
}


def sink_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return read_parquet(df.sparkSession, path, schema=df.schema)


def sink_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV table at `path` and read it back.

    Nulls are written as empty fields and empty strings are quoted, so the two stay distinct.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return scan_csv(df.sparkSession, path, df.schema)


def sink_partitioned_csv(df: DataFrame, path: str, keys: DataFrame) -> DataFrame:
    """Like `sink_csv`, with one partition per row of `keys`. Existing partitions are deleted.

    An empty partition gets a header-only file, so it is not mistaken for missing output.
    """
    options = {**CSV_OPTIONS, "partitionOverwriteMode": "static"}
    df.write.mode("overwrite").partitionBy(*keys.columns).options(**options).csv(path)
    written_keys = (
        scan_csv(df.sparkSession, path, df.schema).select(*keys.columns).distinct()
    )
    header_columns = [
        lit(name).alias(name) for name in df.columns if name not in keys.columns
    ]
    header_rows = keys.join(written_keys, keys.columns, "left_anti").select(
        "*", *header_columns
    )
    writer = header_rows.write.mode("append").partitionBy(*keys.columns)
    writer.options(**options).csv(path, header=False)
    return scan_csv(df.sparkSession, path, df.schema).select(*df.columns)


def scan_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table written by `sink_csv`, preserving line breaks in quoted fields."""
    reader = spark.read.schema(schema).options(**CSV_OPTIONS)
    return reader.csv(
        files.escape_glob(path),
        multiLine=True,
        lineSep="\n",
        nullValue=_EMPTY_STRING_SENTINEL,
    )


def sink_audit_report(audit: DataFrame, path: str, notes: Sequence[str] = ()) -> None:
    """Write the cleaning audit metrics to a titled text report, in step order."""
    lines = [AUDIT_TITLE, "=" * len(AUDIT_TITLE), ""]
    for step, metric, value in audit.orderBy("step").take(len(AUDIT_CAPTIONS)):
        display_value = "n/a" if value is None else value
        lines.append(f"{step}. {AUDIT_CAPTIONS[metric]} ({metric}): {display_value}")
    if notes:
        lines += ["", *notes]
    files.write_text(audit.sparkSession, path, "\n".join(lines) + "\n")


def scan_audit_report(spark: SparkSession, path: str) -> DataFrame:
    """Parse a stored cleaning report into (step, metric, value) rows."""
    pattern = r"^(\d+)\. .* \((\w+)\): (\S+)$"
    step, metric, value = (
        regexp_extract("value", pattern, group) for group in (1, 2, 3)
    )
    return (
        spark.read.text(files.escape_glob(path))
        .filter(col("value").rlike(pattern))
        .select(step.cast("int"), metric, value.try_cast("bigint"))
        .toDF("step", "metric", "value")
    )


def sink_run_summary(summary: DataFrame, path: str) -> None:
    """Write a one-row summary to a single JSON file, including null fields."""
    document = json.dumps(summary.first().asDict(), indent=2)
    files.write_text(summary.sparkSession, path, document + "\n")
