"""Detect documents that contain benchmark items, either verbatim or paraphrased.

Every corpus passage is compared with the benchmark passages by cosine similarity in a latent
semantic space (see `latent_space`). Only the resulting candidates are aligned word by word.
The benchmark is broadcast in blocks of bounded size, and the corpus is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    lit,
    pmod,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tenderflow.llm.arrays import chunk_batches, list_array, chunk_texts
from tenderflow.llm.corpus import store, sanitized_text
from tenderflow.llm.latent_space import (
    BLOCK_WORDS,
    CHUNK_BYTES,
    LatentSpace,
    Passages,
    fit_space,
    compute_idf,
)
from tenderflow.llm.splitting import words

_ARROW_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": "int64",
            "cosine": "float64",
            "overlap": "float64",
            "evidence": "string",
        }
    )
)
LEAKS_TYPE = from_arrow_type(_ARROW_LEAKS_TYPE)

# Number of trailing words used as the answer when an item has no explicit answer.
CLOSING_WORDS = 3

_COSINE_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for flagging a document passage as a leak of a benchmark passage.

    A candidate needs a latent cosine similarity of at least `min_cosine`. It is a leak if it quotes
    `quote_words` consecutive words, if the longest common subsequence covers `min_overlap` of the
    benchmark passage, or if it covers `paraphrase_overlap` and the document contains the answer.
    Overlaps of fewer than `min_words` words are inconclusive, so shorter items are never reported.
    """

    min_cosine: float = 0.25
    quote_words: int = 13
    min_overlap: float = 0.75
    paraphrase_overlap: float = 0.5
    min_words: int = 8


DEFAULT_THRESHOLDS = LeakThresholds()


def align(
    queries: np.ndarray, regions: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row pair's longest common subsequence length and whether it shares an n-gram.

    Each row of `queries` has 32 words, one per bit of the masks used by Hyyro's bit-parallel
    algorithm. Feature 0 is padding and never matches.
    """
    equal = np.where(regions, regions, -1).T[:, :, None] == queries
    match_masks = (
        np.packbits(equal, axis=2, bitorder="little").copy().view("<u4")[:, :, 0]
    )
    unmatched = np.full(len(queries), 0xFFFFFFFF, np.uint32)
    for mask in match_masks:
        new_matches = unmatched & mask
        unmatched = (unmatched + new_matches) | (unmatched - new_matches)
    ngram_masks = match_masks
    for step in range(1, ngram_size):
        ngram_masks = ngram_masks[:-1] << 1 & match_masks[step:]
    return np.bitwise_count(~unmatched), ngram_masks.any(axis=0)


def candidates(
    embeddings: np.ndarray, query_vectors: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded batches of (passage, query, cosine) for all pairs that reach `min_cosine`."""
    batch_size = max(_COSINE_BATCH_SIZE // len(query_vectors), 1)
    buffer = []
    n_buffered = 0
    for start in range(0, len(embeddings), batch_size):
        cosines = (embeddings[start : start + batch_size] @ query_vectors.T).ravel()
        hits = np.flatnonzero(cosines >= min_cosine)
        buffer.append(
            (
                start + hits // len(query_vectors),
                hits % len(query_vectors),
                cosines[hits],
            )
        )
        n_buffered += len(hits)
        if n_buffered > 4096 or start + batch_size >= len(embeddings):
            yield tuple(map(np.concatenate, zip(*buffer, strict=True)))
            buffer, n_buffered = [], 0


def _word_lists(texts: pa.Array) -> list[list[bytes]]:
    return list_array(*words(texts)).to_pylist()


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Search index for one benchmark block. Dot products with `probes` give cosine similarities."""

    space: LatentSpace
    probes: np.ndarray
    features: np.ndarray
    item_ids: pa.Array
    answers: pa.Array

    def matches(
        self, texts: pa.Array, thresholds: LeakThresholds
    ) -> Iterator[tuple[int, dict]]:
        """Yield the text's row index and the match details for each leaked passage."""
        passages = Passages.of(texts)
        normalized_texts = {}
        embeddings = self.space.embed(passages)
        for passage, query, cosine in candidates(
            embeddings, self.probes, thresholds.min_cosine
        ):
            query_features = self.features[query]
            lcs_lengths, is_quote = align(
                query_features,
                passages.features(passage, margin=1),
                thresholds.quote_words,
            )
            overlap = (
                (lcs_lengths >= thresholds.min_words)
                * lcs_lengths
                / np.count_nonzero(query_features, axis=1)
            )
            for k in np.flatnonzero(
                is_quote | (overlap >= thresholds.paraphrase_overlap)
            ):
                row = int(passages.text[passage[k]])
                evidence = "quote" if is_quote[k] else "overlap"
                if not is_quote[k] and overlap[k] < thresholds.min_overlap:
                    if row not in normalized_texts:
                        normalized_texts[row] = _padded_phrase(
                            _word_lists(texts[row : row + 1])[0]
                        )
                    if self.answers[query[k]].as_py() not in normalized_texts[row]:
                        continue
                    evidence = "answer"
                yield row, {
                    "item_id": self.item_ids[query[k]].as_py(),
                    "cosine": min(round(float(cosine[k]), 3), 1.0),
                    "overlap": float(overlap[k]),
                    "evidence": evidence,
                }

    def leaks(self, texts: pa.Array, thresholds: LeakThresholds) -> list[list[dict]]:
        """Return the best match per leaked benchmark item for each text."""
        best_matches = [{} for _ in range(len(texts))]
        ranked = sorted(
            self.matches(texts, thresholds),
            key=lambda m: (m[1]["overlap"], m[1]["cosine"]),
        )
        for row, match in ranked:
            best_matches[row][match["item_id"]] = match
        return [list(per_item.values()) for per_item in best_matches]


def _padded_phrase(tokens: list[bytes]) -> bytes:
    return b" " + b" ".join(tokens) + b" "


def _benchmark_passages(benchmark: DataFrame) -> DataFrame:
    """Split benchmark items into passages, as distinct (`item_id`, `features`, `answer`) rows."""

    def split_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            passages = Passages.of(batch["text"])
            tokenized_items = zip(
                _word_lists(batch["answer"]), _word_lists(batch["text"]), strict=True
            )
            answers = [
                _padded_phrase(answer or text[-CLOSING_WORDS:])
                for answer, text in tokenized_items
            ]
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(passages.text),
                    "features": pa.array(
                        list(passages.features()), pa.list_(pa.int32())
                    ),
                    "answer": pa.array(answers, pa.binary()).take(passages.text),
                }
            )

    answer = sanitized_text("answer") if "answer" in benchmark.columns else lit("")
    items = benchmark.select(
        col("item_id").cast("long"),
        sanitized_text().alias("text"),
        answer.alias("answer"),
    )
    return items.mapInArrow(
        split_passages, "item_id long, features array<int>, answer binary"
    ).distinct()


def _search_benchmark_block(
    texts: DataFrame,
    block: pa.Table,
    idf: np.ndarray,
    rank: int,
    thresholds: LeakThresholds,
) -> Column:
    """Build a column of the leaks found in `text` for one block of benchmark passages."""
    features = (
        block["features"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
    )
    order = np.lexsort(features.T)
    features = features[order]
    block = block.take(order).combine_chunks()
    rows = np.arange(len(block))
    queries = Passages(features.reshape(-1, BLOCK_WORDS), 2 * rows, rows)
    space = fit_space(texts, queries, idf, rank)

    # SVD truncation shrinks query vectors. Rescale them so an exact copy scores a cosine of 1.
    embeddings = space.embed(queries)
    probes = embeddings / np.maximum(
        np.square(embeddings).sum(axis=1, keepdims=True), 1e-12
    )
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        (
            astuple(space),
            probes,
            features,
            block["item_id"].chunk(0),
            block["answer"].chunk(0),
        )
    )

    @arrow_udf(LEAKS_TYPE)
    def detect_leaks(batch: pa.Array) -> pa.Array:
        index = _BenchmarkIndex(
            LatentSpace(*broadcast_index.value[0]), *broadcast_index.value[1:]
        )
        chunks = chunk_texts(batch, CHUNK_BYTES)
        return pa.array(
            [leaks for chunk in chunks for leaks in index.leaks(chunk, thresholds)],
            _ARROW_LEAKS_TYPE,
        )

    return detect_leaks(sanitized_text())


def _build_leaks_column(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds,
    rank: int,
    block_passages: int,
) -> Column:
    passages = store(_benchmark_passages(benchmark), "benchmark")
    n_blocks = -(-passages.count() // block_passages)
    if not n_blocks:
        return array().cast(LEAKS_TYPE)
    texts = documents.select(sanitized_text().alias("text"))
    idf = compute_idf(texts)
    block_id = pmod(xxhash64("item_id", "features"), n_blocks)
    tables = (passages.where(block_id == i).toArrow() for i in range(n_blocks))
    return concat(
        *(
            _search_benchmark_block(texts, table, idf, rank, thresholds)
            for table in tables
            if len(table)
        )
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds = DEFAULT_THRESHOLDS,
    rank: int = 128,
    block_passages: int = 8192,
) -> DataFrame:
    """Add or replace a `leaks` column listing the benchmark items found in each row's full text.

    `benchmark` has `item_id`, `text` and optionally `answer`. Each leak has an `item_id`, a latent
    `cosine`, an `overlap` and an `evidence` of "quote", "overlap" or "answer" (see `LeakThresholds`).
    Case and punctuation are ignored. The benchmark is split into blocks of about `block_passages`
    passages, each costing another corpus scan, and an item is reported once per matching block.

    Null and empty texts on either side never match. Rows are searched independently, so duplicates
    are preserved. Empty input returns no rows, and an empty benchmark produces no leaks.
    """
    return documents.withColumn(
        "leaks",
        _build_leaks_column(documents, benchmark, thresholds, rank, block_passages),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds = DEFAULT_THRESHOLDS,
    rank: int = 128,
    block_passages: int = 8192,
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a leak, leaving the rest unchanged."""
    return documents.where(
        size(
            _build_leaks_column(documents, benchmark, thresholds, rank, block_passages)
        )
        == 0
    )
