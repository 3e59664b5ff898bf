"""Queries that run each corpus operator with production parameters on a directory of tables."""

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_max,
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from tenderflow.llm.bpe import decode, encode, load_ranks
from tenderflow.llm.corpus import text_bytes
from tenderflow.llm.decontamination import find_leaks
from tenderflow.llm.line_dedup import remove_repeated_lines
from tenderflow.llm.near_dedup import group_near_duplicates
from tenderflow.llm.quality import fit_quality, score_quality
from tenderflow.llm.substring_dedup import remove_repeated_substrings
from tenderflow.llm.token_counts import count_tokens
from tenderflow.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tenderflow.plans import tables

DOCUMENTS = "documents"
LABELS = "labels"
BENCHMARK = "benchmark"

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 1024

# Classification threshold: scores at or above this value are predicted positive.
MIN_SCORE = 0.7


def _in_fold(n_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = tables.read(spark, data_dir, LABELS)
    return labels.filter(~held_out).select("doc_id", col(label_col).alias("label"))


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= MIN_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def toxicity_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train the toxicity model on two thirds of the labels, holding out the rest for evaluation."""
    return fit_toxicity(
        documents, _load_training_labels(spark, data_dir, "toxic", _in_fold(3, 1))
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    counts = count_tokens(tables.read(spark, data_dir, DOCUMENTS), TOKENIZER)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token IDs and decoded bytes."""

    @arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.to_numpy().astype("<u4")
        offsets = id_lists.offsets.to_pylist()
        spans = zip(offsets[:-1], offsets[1:], strict=True)
        return pa.array([sha256(ids[start:stop]).hexdigest() for start, stop in spans])

    ranks = load_ranks(spark, RANKS)
    return decode(encode(tables.read(spark, data_dir, DOCUMENTS), ranks), ranks).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        hash_token_ids("ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those held out from training."""
    documents = tables.read(spark, data_dir, DOCUMENTS)
    model = toxicity_model(spark, documents, data_dir)
    return _select_predictions(score_toxicity(documents, model), _in_fold(3, 1))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and flag those held out from training."""
    documents = tables.read(spark, data_dir, DOCUMENTS)
    held_out = _in_fold(4, 2)
    network = fit_quality(
        documents, _load_training_labels(spark, data_dir, "quality", held_out)
    )
    return _select_predictions(score_quality(documents, network), held_out)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with evidence for each leaked item."""
    documents, benchmark = (
        tables.read(spark, data_dir, name) for name in (DOCUMENTS, BENCHMARK)
    )
    return find_leaks(documents, benchmark).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        coalesce(array_max("leaks.overlap"), lit(0.0)).alias("overlap"),
        "leaks",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and summarize the result per document."""
    n_bytes = octet_length(text_bytes()).cast("long")
    return remove_repeated_substrings(
        tables.read(spark, data_dir, DOCUMENTS), 200
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 over word bigrams."""
    return group_near_duplicates(
        tables.read(spark, data_dir, DOCUMENTS), shingle_words=2
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines, returning each document's text and removed runs."""
    n_removed = aggregate(
        "removed_runs", lit(0), lambda acc, run: acc + run.stop - run.start
    )
    return remove_repeated_lines(tables.read(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        "text",
        n_removed.cast("long").alias("n_lines_removed"),
        "removed_runs",
    )
