"""Toxicity scoring based on compression distance.

One zstandard dictionary is trained on toxic text and one on ordinary text. Every window of a
document is compressed with both, and is a hit if the toxic dictionary compresses it to near the
minimum size and clearly better than the ordinary one. A window is one space-delimited lowercase
word: a toxic word saves only a few bytes, which would be lost in the noise of a longer window.

The score is based on the segment with the most hits, so localized abuse in a long text counts as
much as in a short one. Both thresholds and the logistic regression that maps hits to a probability
are calibrated on held-out texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tenderflow.llm.arrays import (
    distinct,
    logistic,
    counts_to_offsets,
    owners,
    chunk_texts,
)
from tenderflow.llm.corpus import labelled_sample, sanitized_text
from tenderflow.llm.splitting import words

SEGMENT_WORDS = 256
DICTIONARY_BYTES = 64 << 10

# Lengths of the word prefixes evaluated as toxicity indicators; the last covers whole words.
_STEM_BYTES = (4, 5, 6, 7, 8, 10, 40)
_FOLDS = 3

# Threshold search grid: bytes allowed above an exact dictionary match, and minimum bytes saved.
_SLACKS, _MIN_GAINS = range(4), range(1, 4)

_CHUNK_BYTES = 4 << 20

# Windows are padded because Zstandard doesn't compress short inputs or match near the input's end.
_PADDING = bytes(32)


@dataclass(frozen=True)
class ToxicityModel:
    """Both compression dictionaries, the hit thresholds in bytes, and the regression weights."""

    toxic: bytes
    ordinary: bytes
    max_length: int
    min_gain: int
    weights: tuple[float, ...]


@dataclass(frozen=True)
class _Windows:
    """The dictionary-encoded windows of a batch of texts."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Windows":
        chunk_words, chunk_offsets = zip(*map(words, chunk_texts(texts)), strict=True)
        encoded = pa.concat_arrays(chunk_words).dictionary_encode()
        offsets = counts_to_offsets(np.concatenate(list(map(np.diff, chunk_offsets))))
        space_padded = pc.binary_join_element_wise(b" ", encoded.dictionary, b" ", b"")
        return cls(space_padded, encoded.indices.to_numpy(), offsets)

    def evidence(self, is_hit: np.ndarray) -> np.ndarray:
        """Return each text's features: intercept, log of max hits per segment, and log length."""
        hits = np.flatnonzero(is_hit[self.codes])
        text_idx = np.searchsorted(self.offsets, hits, "right") - 1
        segment_ends = np.minimum(hits + SEGMENT_WORDS, self.offsets[text_idx + 1])
        max_hits = np.zeros(len(self.offsets) - 1, np.int64)
        np.maximum.at(
            max_hits,
            text_idx,
            np.searchsorted(hits, segment_ends) - np.arange(len(hits)),
        )
        segments = np.diff(self.offsets) / SEGMENT_WORDS
        return np.column_stack(
            [np.ones(len(max_hits)), np.log2(1 + max_hits), np.log1p(segments)]
        )


def compressed_lengths(windows: pa.Array, dictionary: bytes) -> np.ndarray:
    """Return the length of each window when compressed with `dictionary`."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=5,
        search_log=6,
        hash_log=17,
        chain_log=17,
    )
    # Use raw content only: a dictionary's entropy tables capture language rather than tone.
    content = zstandard.ZstdCompressionDict(
        dictionary + b"\1" * 8, zstandard.DICT_TYPE_RAWCONTENT
    )
    compress = zstandard.ZstdCompressor(
        dict_data=content, compression_params=parameters
    ).compress
    padded = pc.binary_join_element_wise(_PADDING, windows, _PADDING, b"")
    return np.fromiter(
        map(len, map(compress, np.asarray(padded))), np.int64, len(padded)
    )


def _compression_gains(
    windows: pa.Array, lengths: np.ndarray, mask: np.ndarray, ordinary_dictionary: bytes
) -> np.ndarray:
    """Return bytes saved per window relative to the ordinary dictionary, or 0 outside `mask`."""
    gains = np.zeros(len(windows), np.int64)
    gains[mask] = (
        compressed_lengths(windows.filter(mask), ordinary_dictionary) - lengths[mask]
    )
    return gains


def _train_dictionary(windows: pa.Array) -> bytes:
    """Train a dictionary on `windows`, or concatenate the distinct ones if there are too few."""
    concatenated = b"".join(windows.unique().to_pylist())
    if len(concatenated) < 512 or len(windows) < 64:
        return concatenated
    shuffled = np.random.default_rng(0).permutation(np.asarray(windows))
    samples = [
        b"".join(shuffled[start : start + 8]) for start in range(0, len(shuffled), 8)
    ]
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=256, d=8, f=18
    ).as_bytes()


def _select_discriminative_windows(
    windows: _Windows, is_toxic: np.ndarray, is_train: np.ndarray
) -> np.ndarray:
    """Return a mask of the distinct windows that indicate toxicity in the training texts.

    Labels apply to whole texts, and most words of a toxic text are harmless. Stems that occur
    mostly in toxic texts are selected greedily by significance, but only if they cover texts that
    earlier stems don't. This stops near-duplicates of a toxic text from flagging its other words.
    """
    is_selected = np.zeros(len(windows.distinct), bool)
    pairs = distinct(windows.codes.astype(np.int64) << 32 | owners(windows.offsets))
    pairs = pairs[is_train[pairs & 0xFFFFFFFF]]
    codes, text_idx = pairs >> 32, pairs & 0xFFFFFFFF
    if is_toxic[text_idx].all() or not is_toxic[text_idx].any():
        return is_selected

    prior, candidates = is_toxic[text_idx].mean(), []
    for size in _STEM_BYTES:
        stems = pc.binary_slice(windows.distinct, 0, 1 + size).dictionary_encode()
        stem_codes = stems.indices.to_numpy().astype(np.int64)
        stem_pairs = distinct(stem_codes[codes] << 32 | text_idx)
        doc_freq = np.maximum(np.bincount(stem_pairs >> 32), 1)
        stem_pairs = stem_pairs[is_toxic[stem_pairs & 0xFFFFFFFF]]
        toxic_freq = np.bincount(stem_pairs >> 32, minlength=len(doc_freq))
        rate = np.clip(toxic_freq / doc_freq, 1e-9, 1 - 1e-9)
        kl_divergence = rate * np.log(rate / prior) + (1 - rate) * np.log(
            (1 - rate) / (1 - prior)
        )
        score = doc_freq * kl_divergence
        ends = np.cumsum(toxic_freq)
        for stem in np.flatnonzero((toxic_freq > 1) & (rate > (1 + prior) / 2)):
            toxic_idx = (
                stem_pairs[ends[stem] - toxic_freq[stem] : ends[stem]] & 0xFFFFFFFF
            )
            candidates.append((score[stem], size, stem, stem_codes, toxic_idx))

    coverage = np.zeros(len(is_toxic), int)
    significance_cutoff = np.log(len(windows.distinct))
    for score, _, stem, stem_codes, toxic_idx in sorted(
        candidates, key=lambda c: c[:3], reverse=True
    ):
        if (
            np.count_nonzero(
                coverage[toxic_idx] < (5 if score > significance_cutoff else 1)
            )
            > 1
        ):
            has_stem = stem_codes == stem
            if not is_selected[has_stem].any():
                is_selected |= has_stem
                coverage[toxic_idx] += 1
    return is_selected


def _train_dictionaries(
    windows: _Windows, is_toxic: np.ndarray, is_train: np.ndarray, max_length: int
) -> tuple[tuple[bytes, bytes], np.ndarray, np.ndarray]:
    """Train both dictionaries; also return each distinct window's toxic-compressed length and gain.

    The ordinary dictionary has limited capacity, so it is trained only on likely false positives.
    """
    is_discriminative = _select_discriminative_windows(windows, is_toxic, is_train)
    text_idx = owners(windows.offsets)

    def train(window_mask: np.ndarray, text_mask: np.ndarray) -> bytes:
        codes = windows.codes[
            window_mask[windows.codes] & (text_mask & is_train)[text_idx]
        ]
        # Downsample frequent windows so that a few words don't dominate training.
        repeats = np.ceil(np.sqrt(np.bincount(codes))).astype(int)
        return _train_dictionary(
            windows.distinct.take(np.repeat(np.arange(len(repeats)), repeats))
        )

    toxic_dictionary = train(is_discriminative, is_toxic)
    lengths = compressed_lengths(windows.distinct, toxic_dictionary)
    is_candidate = lengths <= max_length
    ordinary_dictionary = train(is_candidate & ~is_discriminative, ~is_toxic)
    gains = _compression_gains(
        windows.distinct, lengths, is_candidate, ordinary_dictionary
    )
    return (toxic_dictionary, ordinary_dictionary), lengths, gains


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a weakly L2-regularized logistic regression by Newton's method; return loss, weights."""
    penalty = 0.05
    weights = np.zeros(features.shape[1])
    for _ in range(15):
        probs = logistic(features @ weights)
        gradient = features.T @ (probs - labels) + penalty * weights
        hessian = (features.T * probs * (1 - probs)) @ features + penalty * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(hessian, gradient)
    return (
        np.logaddexp(0, np.where(labels, -1, 1) * (features @ weights)).sum(),
        weights,
    )


def _evaluate_fold(
    texts: pa.Array, is_toxic: np.ndarray, fold: int, thresholds: list[tuple]
) -> dict:
    """Train dictionaries with `fold` held out and compute its features for each threshold pair."""
    windows = _Windows.of(texts)
    is_held_out = np.arange(len(is_toxic)) % _FOLDS == fold
    length_limit, _ = max(thresholds)
    dictionaries, lengths, gains = _train_dictionaries(
        windows, is_toxic, ~is_held_out, length_limit
    )
    features = [
        windows.evidence((lengths <= max_length) & (gains >= min_gain))[
            is_held_out
        ].ravel()
        for max_length, min_gain in thresholds
    ]
    return {"fold": fold, "dictionaries": dictionaries, "evidence": features}


def score_texts(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Return the toxicity probability of each text in an in-memory array."""
    windows = _Windows.of(texts)
    lengths = compressed_lengths(windows.distinct, model.toxic)
    gains = _compression_gains(
        windows.distinct, lengths, lengths <= model.max_length, model.ordinary
    )
    return logistic(
        (windows.evidence(gains >= model.min_gain) * model.weights).sum(axis=1)
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 6000,
    max_bytes: int = 20 << 20,
) -> ToxicityModel:
    """Fit a model on up to `max_rows` untruncated labelled texts, totalling at most `max_bytes`.

    `labels` has `doc_id` and `label`, which is 1 for toxic. Null labels are ignored and texts are
    deduplicated. If there are no labelled texts, every score is 0.5.
    """
    texts, is_toxic = labelled_sample(documents, labels, max_rows, max_bytes)
    if not len(is_toxic):
        return ToxicityModel(b"", b"", 0, 1, (0.0, 0.0, 0.0))
    (match_length,) = compressed_lengths(pa.array([b" window "]), b" window ").tolist()
    thresholds = [
        (match_length + slack, gain) for slack, gain in product(_SLACKS, _MIN_GAINS)
    ]
    sample = documents.sparkSession.sparkContext.broadcast((texts, is_toxic))

    def evaluate_folds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _evaluate_fold(*sample.value, fold, thresholds)
                for fold in batch["id"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results)

    # One task per cross-validation fold, plus one that trains on the full sample.
    folds = documents.sparkSession.range(_FOLDS + 1, numPartitions=_FOLDS + 1)
    schema = "fold long, dictionaries array<binary>, evidence array<array<double>>"
    *cv_results, full_result = sorted(
        folds.mapInArrow(evaluate_folds, schema).collect()
    )
    y_true = np.concatenate([is_toxic[result.fold :: _FOLDS] for result in cv_results])
    fits = []
    for index, threshold_pair in enumerate(thresholds):
        features = np.concatenate([result.evidence[index] for result in cv_results])
        loss, weights = _fit_logistic_regression(
            features.reshape(len(y_true), -1), y_true
        )
        fits.append((loss, *threshold_pair, tuple(weights.tolist())))
    return ToxicityModel(*map(bytes, full_result.dictionaries), *min(fits)[1:])


def _toxicity_score_column(model: ToxicityModel) -> Column:
    @arrow_udf("double")
    def score_batch(texts: pa.Array) -> pa.Array:
        chunks = chunk_texts(texts, _CHUNK_BYTES)
        return pa.array(np.concatenate([score_texts(chunk, model) for chunk in chunks]))

    return score_batch(sanitized_text())


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, output: str = "score"
) -> DataFrame:
    """Add or replace the `output` column with each row's toxicity probability.

    Long texts are not truncated. A null or empty text is scored as having no hits.
    Rows are scored independently, so duplicates are preserved and empty input returns no rows.
    """
    return documents.withColumn(output, _toxicity_score_column(model))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, min_score: float = 0.7
) -> DataFrame:
    """Return the rows that `score_toxicity` scores below `min_score`, unchanged."""
    return documents.filter(_toxicity_score_column(model) < min_score)
