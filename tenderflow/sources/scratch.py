"""Intermediate tables, stored in the shared directory set by `spark.checkpoint.dir`.

A materialized table survives executor loss, truncates the lineage of an iterative job, allows
column pruning per reader, and gives the planner actual size statistics instead of estimates.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tenderflow.errors import InputError
from tenderflow.sources import files
from tenderflow.sources.snapshots import read_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Maps each scratch root to this process's run directory and its cleanup callback.
_run_folders: dict[str, tuple[str, Callable[[], object]]] = {}
_lock = threading.Lock()


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise InputError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path in this run's scratch directory."""
    scratch_root = _get_scratch_root(spark)
    with _lock:
        if scratch_root not in _run_folders:
            _run_folders[scratch_root] = files.create_temp_folder(
                spark, scratch_root, "tenderflow"
            )
        run_dir, _ = _run_folders[scratch_root]
    return files.join(run_dir, f"{label}-{uuid.uuid4().hex[:12]}")


def clear() -> None:
    """Delete this process's scratch directories, invalidating any DataFrames that read them."""
    with _lock:
        while _run_folders:
            _, (_, cleanup) = _run_folders.popitem()
            cleanup()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Eagerly write `df` to the scratch directory and read it back."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return read_parquet(df.sparkSession, path, schema=df.schema)
