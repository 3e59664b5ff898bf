"""Count tokens without materializing token ids.

A byte-level tokenizer encodes each pre-token (e.g. a word with its leading space) independently.
Each distinct pre-token is therefore encoded once for the whole corpus, and a document's token count
is the sum of its pre-tokens' subword counts, weighted by their frequency in the document.
"""

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    inline,
    log2,
    monotonically_increasing_id,
    octet_length,
)
from tokenizers import Tokenizer

from tenderflow.errors import InputError
from tenderflow.llm.arrays import chunk_batches, list_array, owners, chunk_texts
from tenderflow.llm.corpus import read_vocabulary, store, sanitized_text
from tenderflow.llm.splitting import pre_tokenize
from tenderflow.operators.joins import lookup_join

# Limits for broadcasting the most frequent pre-tokens: row count and bytes each (20 MB in total).
MAX_COMMON, MAX_COMMON_BYTES = 500_000, 32

_CHUNK_BYTES = 2 << 20


def _get_special_tokens(tokenizer_json: str) -> list[str]:
    """Return the tokenizer's added tokens. Raise InputError if it splits unlike `pre_tokenize`."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[key]
            for token in added_tokens
            for key in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise InputError(
            "Tokens are counted only for byte-level tokenizers that keep text as is."
        )
    return [token["content"] for token in added_tokens]


def _piece_counts(
    texts: DataFrame, tokenizer_json: str, special_tokens: Sequence[str]
) -> DataFrame:
    """Return each distinct `pre_token` with its corpus `occurrences` and subword count `pieces`."""
    tokenizer_broadcast = texts.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = chunk_texts(batch["text"], _CHUNK_BYTES)
            counts = [
                pc.value_counts(pre_tokenize(chunk, special_tokens)[0])
                for chunk in chunks
            ]
            table = pa.Table.from_struct_array(pa.chunked_array(counts))
            totals = table.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            yield from totals.rename_columns(["pre_token", "occurrences"]).to_batches()

    @arrow_udf("int")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_broadcast.value)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        for batch in batches:
            strings = batch.cast(pa.string()).to_pylist()
            encoded = (
                tokenizer.encode(string, add_special_tokens=False) for string in strings
            )
            yield pa.array(map(len, encoded), pa.int32())

    return (
        texts.mapInArrow(count_pre_tokens, "pre_token binary, occurrences long")
        .groupBy("pre_token")
        .agg(F.sum("occurrences").alias("occurrences"))
        .withColumn("pieces", count_pieces("pre_token"))
    )


def _most_frequent_pre_tokens(counts: DataFrame, max_rows: int) -> pa.Table:
    """Collect up to `max_rows` short pre-tokens and piece counts, using a frequency histogram."""
    short = counts.filter(octet_length("pre_token") <= MAX_COMMON_BYTES)
    bucket = floor(4 * log2("occurrences"))
    histogram = sorted(short.groupBy(bucket).count().collect(), reverse=True)
    within_limit = np.cumsum([row_count for _, row_count in histogram]) <= max_rows
    buckets = [
        value for (value, _), fits in zip(histogram, within_limit, strict=True) if fits
    ]
    return (
        short.filter(bucket.isin(buckets))
        .select("pre_token", "pieces")
        .toArrow()
        .combine_chunks()
    )


def _lookup_common_pre_tokens(
    batch: pa.RecordBatch, common: pa.Table, special_tokens: Sequence[str]
) -> pa.RecordBatch:
    """Sum the piece counts of each text's common pre-tokens; list rare ones with frequencies."""
    pre_tokens, offsets = pre_tokenize(batch["text"], special_tokens)
    encoded = pre_tokens.dictionary_encode()
    pairs, frequency = np.unique(
        owners(offsets) << 32 | encoded.indices, return_counts=True
    )
    row_idx, codes = pairs >> 32, pairs & 0xFFFFFFFF
    common_idx = pc.index_in(encoded.dictionary, value_set=common["pre_token"])
    pieces = common["pieces"].take(common_idx).fill_null(0).to_numpy()[codes]
    is_rare = pieces == 0
    rare = pa.StructArray.from_arrays(
        [encoded.dictionary.take(codes[is_rare]), frequency[is_rare]],
        ["pre_token", "frequency"],
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
            "common_tokens": np.bincount(
                row_idx, pieces * frequency, len(batch)
            ).astype(np.int64),
            "rare": list_array(
                rare, np.searchsorted(row_idx[is_rare], np.arange(len(batch) + 1))
            ),
        }
    )


def count_tokens(
    documents: DataFrame,
    tokenizer: str,
    folder: str | None = None,
    max_common: int = MAX_COMMON,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` per row, using a byte-level `tokenizer` JSON file.

    No special tokens are added, but any that appear in a text count as one token each. Null or
    empty texts have zero tokens, and long texts are not truncated. Duplicate rows and rows with a
    null doc_id each get their own result. Other columns are ignored; empty input returns no rows.

    To avoid skew, the `max_common` most frequent pre-tokens (the hot keys) are broadcast and joined
    map-side during pre-tokenization. Only the rare pre-tokens go through a shuffle join.
    """
    spark = documents.sparkSession
    tokenizer_json = read_vocabulary(spark, tokenizer, folder)
    special_tokens = _get_special_tokens(tokenizer_json)
    texts = documents.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    counts = store(
        _piece_counts(texts.select("text"), tokenizer_json, special_tokens),
        "piece-counts",
    )
    common_broadcast = spark.sparkContext.broadcast(
        _most_frequent_pre_tokens(counts, max_common)
    )

    def join_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, _CHUNK_BYTES):
            yield _lookup_common_pre_tokens(
                batch, common_broadcast.value, special_tokens
            )

    partial_counts = texts.mapInArrow(
        join_common,
        "doc_id long, n_bytes long, common_tokens long,"
        " rare array<struct<pre_token: binary, frequency: long>>",
    )
    rows = store(
        partial_counts.withColumn("row", monotonically_increasing_id()), "frequencies"
    )
    rare_sums = (
        lookup_join(
            rows.select("row", inline("rare")),
            counts.drop("occurrences"),
            ["pre_token"],
            ["row"],
        )
        .groupBy("row")
        .agg(F.sum(col("frequency") * col("pieces")).alias("rare_tokens"))
    )
    return rows.join(rare_sums, "row", "left").selectExpr(
        "doc_id", "n_bytes", "common_tokens + coalesce(rare_tokens, 0) AS n_tokens"
    )
