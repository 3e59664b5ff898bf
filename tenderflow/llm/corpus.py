"""Shared helpers for LLM operators: reading documents, materializing steps and joining results."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    transform,
    xxhash64,
)

from tenderflow.errors import InputError
from tenderflow.sources import files
from tenderflow.sources.scratch import materialize

DOCUMENT_KEY = "document struct<doc_id: long, text_hash: int>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitized_text(column: str = "text") -> Column:
    """Return the text column, replacing nulls with "" and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def text_bytes() -> Column:
    """Return the raw bytes of `text`, treating null as empty."""
    return coalesce(col("text"), lit("")).cast("binary")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, making Spark evaluate `value` once instead of per array element."""
    return transform(array(value), body)[0]


def document_key() -> Column:
    """Build the `document` join key, which also distinguishes null or duplicate doc_ids by text."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, F.hash("text").alias("text_hash")).alias("document")


def join_document_results(
    documents: DataFrame, results: DataFrame, outputs: dict[str, Column]
) -> DataFrame:
    """Left join `results` to `documents` and add `outputs`, replacing columns of the same name.

    `results` must have at most one row per `document`. Outputs may reference its columns and
    `text`; the other columns of `documents` are packed into a struct to avoid name collisions.
    """
    packed = documents.select(
        document_key(), "text", struct(col("*")).dropFields("text").alias("row")
    )
    input_cols = {
        name.lower(): col("row")[name].alias(name) for name in documents.columns
    }
    output_cols = {
        name: value.alias(name)
        for name, value in ({"text": col("text")} | outputs).items()
    }
    # A shuffle hash join holds only the results in memory and avoids sorting the texts.
    joined = packed.join(results.hint("shuffle_hash"), "document", "left")
    return joined.select(*(input_cols | output_cols).values())


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 8 MB for the rest of the session, unless a limit is already set.

    Spark's default suits short rows. With full texts, workers would hold hundreds of megabytes.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "8m")


def store(df: DataFrame, label: str) -> DataFrame:
    """Eagerly materialize `df` to shared scratch space and clean up its shuffle files."""
    limit_arrow_batch_size(df.sparkSession)
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def read_vocabulary(spark: SparkSession, name: str, folder: str | None = None) -> str:
    """Read a tokenizer file from `folder`, which defaults to $TOKENIZER_DIR."""
    if folder is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise InputError(
                f"Name the folder that holds {name}, or set TOKENIZER_DIR."
            )
        folder = os.environ["TOKENIZER_DIR"]
        # Treat a TOKENIZER_DIR without a scheme as local, regardless of the default file system.
        folder = folder if "://" in folder else f"file:{os.path.abspath(folder)}"
    path = files.join(folder, name)
    if not files.is_file(spark, path):
        raise InputError(f"Tokenizer file not found: {path}")
    return files.read_text(spark, path)


def labelled_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Collect a training sample of full texts and boolean labels, within the row and byte limits.

    `labels` has `doc_id` and a `label` of 0 or 1; rows with a null in either are ignored. Texts are
    deduplicated and labelled by majority vote, and ties are dropped. Texts are sampled in hash
    order, so the sample doesn't depend on partitioning or row order.
    """
    texts = documents.select(
        "doc_id", sanitized_text().alias("text"), xxhash64("text").alias("draw")
    )
    valid_labels = labels.select("doc_id", col("label").cast("double")).dropna()
    sampled_ids = (
        texts.select("doc_id", "draw", octet_length("text").alias("size"))
        .join(valid_labels, "doc_id")
        .groupBy("draw", "size")
        .agg(F.min("doc_id").alias("doc_id"), avg("label").alias("share"))
        .filter((col("share") != 0.5) & (col("size") <= max_bytes))
        .orderBy("draw")
        .limit(max_rows)
        .withColumn("bytes_so_far", F.sum("size").over(Window.orderBy("draw")))
        .filter(col("bytes_so_far") <= max_bytes)
    )
    sample = texts.join(broadcast(sampled_ids), ["doc_id", "draw"]).select(
        "draw", "text", "share"
    )
    table = sample.distinct().toArrow().sort_by("draw")
    return table["text"].combine_chunks(), table["share"].to_numpy() > 0.5
