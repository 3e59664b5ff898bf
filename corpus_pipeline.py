"""Preprocessing pipeline that converts raw documents to token IDs for training.

Each stage takes (spark, docs, sf_dir), where `sf_dir` holds the tables `documents`, `labels` and
`benchmark`. A stage's output is written as Parquet to shared storage and read back as the next
stage's `docs`, which limits recomputation after an executor failure to part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tenderflow.llm import queries
from tenderflow.llm.bpe import decode, encode, load_ranks
from tenderflow.llm.corpus import store, text_bytes
from tenderflow.llm.decontamination import drop_contaminated
from tenderflow.llm.line_dedup import drop_repeated_lines
from tenderflow.llm.near_dedup import drop_near_duplicates
from tenderflow.llm.toxicity import drop_toxic
from tenderflow.plans import tables


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are scored as non-toxic."""
    return drop_toxic(
        docs, queries.toxicity_model(spark, docs, sf_dir), queries.MIN_SCORE
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left empty as a result.

    Texts that were already null or blank are unchanged.
    """
    return drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% overlap of five-word shingles).

    Duplicate rows are reduced to one. Null and blank texts never match and are retained.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote or paraphrase a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, tables.read(spark, sf_dir, queries.BENCHMARK))


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, returning `doc_id`, token `ids`, `n_tokens` and a round-trip check.

    Null and empty texts produce no tokens.
    """
    ranks = load_ranks(spark, queries.RANKS)
    return decode(encode(docs, ranks), ranks).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == text_bytes()).alias("round_trips"),
    )


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`. An empty table gives an empty result."""
    docs = tables.read(spark, sf_dir, queries.DOCUMENTS)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
