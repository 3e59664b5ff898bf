"""Latent semantic analysis of TF-IDF passage vectors, using a distributed randomised SVD.

Texts are split into blocks of 16 hashed words, and a passage is two consecutive blocks. Passages
therefore overlap by half, and any 17 consecutive words fall within one passage. Each word counts
once per block, so a heavily repeated word can't dominate the vector.

The matrix has an L2-normalised TF-IDF row for every corpus passage and every query, with the
queries given the same total weight as the corpus. Its columns are the query vocabulary, since other
words affect cosine similarity to a query only through the passage norm. The matrix is never
materialized; tasks multiply by their rows as they read the texts.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tenderflow.llm.arrays import (
    GOLDEN_GAMMA,
    chunk_batches,
    sliding_uint64,
    counts_to_offsets,
    concat_ranges,
    run_starts,
    mix64,
)
from tenderflow.llm.splitting import runs, word_bytes

BLOCK_WORDS = 16

# Words are hashed to features starting at 1; feature 0 pads a text's last block.
FEATURES = 1 << 18

_OVERSAMPLING = 8

# Sized so that a chunk's passage embeddings fit in the CPU cache.
CHUNK_BYTES = 1 << 18


def _word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word's length and first and last eight bytes; return features and text offsets."""
    data, word_mask, byte_offsets = word_bytes(texts)
    starts, lengths, offsets = runs(word_mask, byte_offsets)
    byte_windows = sliding_uint64(data)
    long_words = np.flatnonzero(lengths > 8)
    keys = byte_windows[starts] << (8 * np.maximum(8 - lengths, 0)).view(np.uint64)
    suffix_keys = byte_windows[starts[long_words] + lengths[long_words] - 8] + lengths[
        long_words
    ].view(np.uint64)
    keys[long_words] += suffix_keys * GOLDEN_GAMMA
    return np.maximum(mix64(keys) & FEATURES - 1, 1), offsets


def _deduplicate_per_row(features: np.ndarray) -> np.ndarray:
    sorted_features = np.sort(features)
    sorted_features[:, 1:] *= sorted_features[:, 1:] != sorted_features[:, :-1]
    return sorted_features


@dataclass(frozen=True)
class Passages:
    """Feature blocks, with an empty block between texts, and each passage's start block index."""

    blocks: np.ndarray
    starts: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Passages":
        """Split texts into passages. A text without words produces none."""
        features, offsets = _word_features(texts)
        word_counts = np.diff(offsets)
        block_counts = -(-word_counts // BLOCK_WORDS)
        block_offsets = counts_to_offsets(block_counts + 1) + 1
        flat = np.zeros((block_offsets[-1] + 1) * BLOCK_WORDS, np.int32)
        flat[concat_ranges(block_offsets[:-1] * BLOCK_WORDS, word_counts)] = features
        passage_counts = np.where(block_counts > 1, block_counts - 1, block_counts)
        text_indices = np.repeat(np.arange(len(word_counts)), passage_counts)
        return cls(
            flat.reshape(-1, BLOCK_WORDS),
            concat_ranges(block_offsets[:-1], passage_counts),
            text_indices,
        )

    def features(
        self, indices: np.ndarray | slice = np.s_[:], margin: int = 0
    ) -> np.ndarray:
        """Return the selected passages' features in text order, with `margin` blocks per side."""
        offsets = np.arange(-margin, 2 + margin)
        return self.blocks[self.starts[indices, None] + offsets].reshape(
            -1, len(offsets) * BLOCK_WORDS
        )

    @cached_property
    def block_terms(self) -> np.ndarray:
        """Each block's distinct features, padded with 0."""
        return _deduplicate_per_row(self.blocks)

    def terms(self) -> np.ndarray:
        """Return each passage's features, deduplicated within each of its two blocks."""
        return np.hstack(
            [self.block_terms[self.starts], self.block_terms[self.starts + 1]]
        )

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector."""
        sorted_terms = np.sort(self.terms())
        squares = np.square(idf.take(sorted_terms))
        # A second occurrence raises the squared term frequency from 1 to 4.
        squares[:, 1:][sorted_terms[:, 1:] == sorted_terms[:, :-1]] *= 3
        return np.sqrt(squares.sum(axis=1))


@dataclass(frozen=True)
class LatentSpace:
    """Per-feature `idf` and `column` index, and the latent basis. Column 0 is out-of-vocabulary."""

    idf: np.ndarray
    column: np.ndarray
    basis: np.ndarray

    @cached_property
    def weights(self) -> np.ndarray:
        """The IDF of each column."""
        return np.append(np.float32(0), self.idf[self.column > 0])[:, None]

    @cached_property
    def weighted_basis(self) -> np.ndarray:
        """The IDF-weighted basis: each term's contribution to an embedding, per occurrence."""
        return self.basis * self.weights

    def embed(self, passages: Passages) -> np.ndarray:
        """Project each passage's L2-normalised TF-IDF vector into the latent space."""
        return _project_passages(
            self.column.take(passages.block_terms), passages, self, power=1
        )


def _segment_sum(
    table: np.ndarray, indices: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Sum the rows of `table` selected by each segment of `indices` (a sparse matrix product).

    Step i adds the i-th row of every segment in one vectorised operation. Segments are sorted
    longest first, so the active ones always form a prefix; the last few are summed individually.
    """
    order = np.argsort(-counts)
    starts = counts_to_offsets(counts)[order]
    lengths = counts[order]
    sums = np.zeros((len(counts), table.shape[1]), np.float32)
    for step in count():
        n_active = np.count_nonzero(lengths > step)
        if n_active <= step:
            break
        sums[:n_active] += table.take(indices[starts[:n_active] + step], axis=0)
    for segment in range(n_active):
        remaining = indices[starts[segment] + step : starts[segment] + lengths[segment]]
        sums[segment] += np.ones(len(remaining), np.float32) @ table.take(
            remaining, axis=0
        )
    return sums.take(np.argsort(order), axis=0)


def _project_passages(
    columns: np.ndarray, passages: Passages, space: LatentSpace, power: int
) -> np.ndarray:
    """Multiply each passage's TF-IDF row by the basis and divide by its norm raised to `power`."""
    per_block = _segment_sum(
        space.weighted_basis, columns[columns > 0], np.count_nonzero(columns, 1)
    )
    products = (per_block[:-1] + per_block[1:]).take(passages.starts, axis=0)
    products *= passages.norms(space.idf)[:, None] ** -power
    return products


def add_gram_product(total: np.ndarray, passages: Passages, space: LatentSpace) -> None:
    """Add A'A times the basis to `total`, where A holds the passages' L2-normalised TF-IDF rows."""
    columns = space.column.take(passages.block_terms)
    projections = np.zeros((len(columns) + 1, total.shape[1]), np.float32)
    projections[passages.starts + 1] = _project_passages(
        columns, passages, space, power=2
    )

    # Transpose via a column-to-block inverted index. Each block is also in the preceding passage.
    positions = np.flatnonzero(columns)
    postings = np.sort(
        columns.ravel()[positions].astype(np.int64) << 32 | positions // BLOCK_WORDS
    )
    column_starts = np.flatnonzero(run_starts(postings >> 32))
    column_ids = postings[column_starts] >> 32
    counts = np.diff(column_starts, append=len(postings))
    sums = _segment_sum(
        projections[:-1] + projections[1:], postings & 0xFFFFFFFF, counts
    )
    sums *= space.weights[column_ids]
    total[column_ids] += sums


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of every feature, treating each passage as a document."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(FEATURES, np.int64)
        n_passages = 0
        for batch in chunk_batches(batches, CHUNK_BYTES):
            distinct_terms = _deduplicate_per_row(Passages.of(batch["text"]).terms())
            np.add.at(doc_freqs, distinct_terms.ravel(), 1)
            n_passages += len(distinct_terms)
        # Treat padding as present in every passage, so feature 0 stores the passage count.
        doc_freqs[0] = n_passages
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = texts.mapInArrow(count_doc_freqs, "feature long, holders long")
    features, counts = (
        partial_counts.groupBy("feature").sum("holders").toArrow().columns
    )
    doc_freqs = np.bincount(features, counts, FEATURES)
    idf = 1 + np.log((1 + doc_freqs[0]) / (1 + doc_freqs))
    idf[0] = 0
    return idf.astype(np.float32)


def _corpus_gram_product(texts: DataFrame, space: LatentSpace) -> np.ndarray:
    """Compute A'A times the basis over the whole corpus, divided by the passage count."""
    broadcast_space = texts.sparkSession.sparkContext.broadcast(astuple(space))
    axis_cols = [f"axis_{axis}" for axis in range(space.basis.shape[1])]

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_space = LatentSpace(*broadcast_space.value)
        product = np.zeros_like(local_space.basis)
        for batch in chunk_batches(batches, CHUNK_BYTES):
            passages = Passages.of(batch["text"])
            add_gram_product(product, passages, local_space)
            # Column 0 has zero weight, so its row can store the passage count.
            product[0] += len(passages.starts)
        yield pa.record_batch(
            [np.arange(len(product)), *product.T], ["column", *axis_cols]
        )

    partials = texts.mapInArrow(
        compute_partial_product,
        "column long" + "".join(f", {c} float" for c in axis_cols),
    )
    summed = partials.groupBy("column").sum(*axis_cols).toArrow()
    product = np.zeros(space.basis.shape)
    product[summed["column"].to_numpy()] = np.column_stack(summed.columns[1:])
    return product * (space.weights > 0) / max(product[0, 0], 1)


def fit_space(
    texts: DataFrame, queries: Passages, idf: np.ndarray, rank: int, passes: int = 1
) -> LatentSpace:
    """Fit the top `rank` right singular vectors of the passage matrix in `passes` corpus scans.

    Random vectors are multiplied by A'A and orthonormalised, first using only the queries, which
    needs no scan. The Nystrom method recovers the singular vectors from the last product (Halko,
    Martinsson and Tropp, 2011). Only matrices with one row per query term reach the driver.
    """
    in_vocabulary = np.bincount(queries.features().ravel(), minlength=FEATURES) > 0
    in_vocabulary[0] = False
    column = (np.cumsum(in_vocabulary) * in_vocabulary).astype(np.int32)

    def build_space(basis: np.ndarray) -> LatentSpace:
        return LatentSpace(idf, column, np.ascontiguousarray(basis, np.float32))

    def compute_query_product(space: LatentSpace) -> np.ndarray:
        total = np.zeros(space.basis.shape)
        add_gram_product(total, queries, space)
        return total / len(queries.starts)

    shape = (1 + in_vocabulary.sum(), rank + _OVERSAMPLING)
    product = compute_query_product(
        build_space(np.random.default_rng(0).standard_normal(shape))
    )
    for _ in range(passes):
        sketch = build_space(np.linalg.qr(product).Q)
        product = _corpus_gram_product(texts, sketch) + compute_query_product(sketch)
    eigenvalues, eigenvectors = np.linalg.eigh(sketch.basis.T @ product)
    above_tolerance = eigenvalues > 1e-6 * eigenvalues[-1]
    factor = (
        product
        @ eigenvectors[:, above_tolerance]
        / np.sqrt(eigenvalues[above_tolerance])
    )
    return build_space(np.linalg.svd(factor, full_matrices=False).U[:, :rank])
