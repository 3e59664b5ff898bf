"""Document quality classification with a small byte-level convolutional network.

Each text is split into overlapping chunks that cover all of it. Each chunk's bytes are embedded,
convolved and max-pooled, and a hidden layer maps the pooled features to a logit. The mean logit
over the chunks, weighted by byte count, gives the document's probability.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tenderflow.llm.arrays import (
    flatten_bytes,
    logistic,
    counts_to_offsets,
    owners,
    concat_ranges,
    chunk_texts,
)
from tenderflow.llm.corpus import labelled_sample, sanitized_text

EMBEDDING = 8
FILTER_BYTES = 8
FILTERS = 32
HIDDEN = 32

# Chunks overlap by the filter width, so each filter is applied exactly once per byte offset.
CHUNK_BYTES = 256
CHUNK_STRIDE = CHUNK_BYTES - FILTER_BYTES

# Padding symbol for positions past the end of a text.
END_SYMBOL = 256

_TEXTS_PER_STEP = 32
_CHUNKS_PER_TEXT = 3
_LEARNING_RATE = 0.01
_BATCH_BYTES = 1 << 16

Network = dict[str, np.ndarray]


@dataclass(frozen=True)
class Chunks:
    """One row of symbols per chunk, each chunk's weight within its text, and per-text offsets."""

    symbols: np.ndarray
    shares: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Chunks":
        """Split texts into chunks; an empty text yields a single chunk of padding."""
        data, byte_offsets = flatten_bytes(texts)
        sizes = np.maximum(np.diff(byte_offsets), 1)
        counts = -(-sizes // CHUNK_STRIDE)
        text_idx = owners(counts_to_offsets(counts))
        starts = CHUNK_STRIDE * concat_ranges(0, counts)
        padded = np.concatenate([data, np.full(CHUNK_BYTES, END_SYMBOL, np.int16)])
        symbols = sliding_window_view(padded, CHUNK_BYTES)[
            byte_offsets[text_idx] + starts
        ]
        symbols[
            np.arange(CHUNK_BYTES)
            >= (np.diff(byte_offsets)[text_idx] - starts)[:, None]
        ] = END_SYMBOL
        weights = np.minimum(sizes[text_idx] - starts, CHUNK_STRIDE) / sizes[text_idx]
        return cls(symbols, weights, counts_to_offsets(counts))


def init_network(rng: np.random.Generator) -> Network:
    """Initialize an untrained network that scores every text as 0.5."""
    fan_in = FILTER_BYTES * EMBEDDING
    layers = {
        "embedding": rng.normal(0, 0.5, (END_SYMBOL + 1, EMBEDDING)),
        "filters": rng.normal(0, fan_in**-0.5, (fan_in, FILTERS)),
        "hidden": rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN)),
        "hidden_bias": np.zeros(HIDDEN),
        "output": np.zeros(HIDDEN),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in layers.items()}


def _convolve(network: Network, symbols: np.ndarray) -> np.ndarray:
    """Return activations indexed by (pos % FILTER_BYTES, chunk, pos // FILTER_BYTES, filter).

    Windows that start one filter width apart are contiguous in memory, so the convolution takes one
    small matrix multiplication per shift and chunk, without copying any windows.
    """
    embedded = network["embedding"].take(
        np.append(symbols, [END_SYMBOL] * FILTER_BYTES), axis=0
    )
    shape = (len(symbols), CHUNK_BYTES // FILTER_BYTES)
    out = np.empty((FILTER_BYTES, *shape, FILTERS), embedded.dtype)
    for shift in range(FILTER_BYTES):
        windows = embedded[shift : shift + symbols.size].reshape(*shape, -1)
        np.matmul(windows, network["filters"], out=out[shift])
    return out[:, :, :-1]


def _forward_head(
    network: Network, pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hidden activations and logit of each chunk."""
    hidden = np.maximum(pooled @ network["hidden"] + network["hidden_bias"], 0)
    return hidden, hidden @ network["output"] + network["output_bias"]


def score_texts(texts: pa.Array, network: Network) -> np.ndarray:
    """Return the probability that each text in an in-memory batch is high quality."""
    chunks = Chunks.of(texts)
    pooled = _convolve(network, chunks.symbols).max(axis=0).max(axis=1)
    _, logits = _forward_head(network, pooled.astype(np.float64))
    return logistic(np.add.reduceat(logits * chunks.shares, chunks.offsets[:-1]))


def compute_gradients(
    network: Network, symbols: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute mean log loss gradients. Each text must have the same number of `symbols` rows."""
    activations = _convolve(network, symbols)
    chunk = np.arange(len(symbols))[:, None]
    channel = np.arange(FILTERS)
    quotient = activations.max(axis=0).argmax(axis=1)
    remainder = activations[:, chunk, quotient, channel].argmax(axis=0)
    pooled = activations[remainder, chunk, quotient, channel]
    hidden, logits = _forward_head(network, pooled)

    error = logistic(logits.reshape(len(labels), -1).mean(axis=1)) - labels
    grad_output = np.repeat(error, len(symbols) // len(labels)) / len(symbols)
    grad_hidden = grad_output[:, None] * network["output"] * (hidden > 0)
    grad_pooled = grad_hidden @ network["hidden"].T

    # Max pooling propagates the gradient only through each filter's argmax window.
    positions = (quotient * FILTER_BYTES + remainder)[:, :, None] + np.arange(
        FILTER_BYTES
    )
    argmax_symbols = symbols[chunk[:, :, None], positions]
    windows = network["embedding"][argmax_symbols].reshape(len(symbols), FILTERS, -1)
    grad_symbols = (grad_pooled[:, :, None] * network["filters"].T).reshape(
        -1, EMBEDDING
    )
    grad_embedding = [
        np.bincount(argmax_symbols.ravel(), col, END_SYMBOL + 1)
        for col in grad_symbols.T
    ]
    return {
        "embedding": np.column_stack(grad_embedding),
        "filters": np.einsum("cfw,cf->wf", windows, grad_pooled),
        "hidden": pooled.T @ grad_hidden,
        "hidden_bias": grad_hidden.sum(axis=0),
        "output": hidden.T @ grad_output,
        "output_bias": grad_output.sum(keepdims=True),
    }


def train_network(
    texts: pa.Array, labels: np.ndarray, steps: int, seed: int = 0
) -> Network:
    """Train with Adam on mini-batches, estimating each text's mean logit from sampled chunks."""
    rng = np.random.default_rng(seed)
    network = init_network(rng)
    if not len(labels):
        return network
    chunks = Chunks.of(texts)
    cumulative_weights = np.cumsum(chunks.shares)[:-1]
    first_moment = dict.fromkeys(network, 0.0)
    second_moment = dict.fromkeys(network, 0.0)
    for step in range(1, steps + 1):
        text_idx = rng.integers(len(labels), size=_TEXTS_PER_STEP)
        sample_points = text_idx[:, None] + rng.random(
            (_TEXTS_PER_STEP, _CHUNKS_PER_TEXT)
        )
        symbols = chunks.symbols[
            np.searchsorted(cumulative_weights, sample_points.ravel())
        ]
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
        for name, gradient in compute_gradients(
            network, symbols, labels[text_idx]
        ).items():
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
            second_moment[name] = 0.99 * second_moment[name] + 0.01 * gradient**2
            denominator = np.sqrt(second_moment[name] / (1 - 0.99**step)) + 1e-8
            network[name] -= (
                learning_rate * first_moment[name] / (1 - 0.9**step) / denominator
            )
    return network


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_bytes: int = 32 << 20,
    steps: int = 1000,
) -> Network:
    """Train on up to `max_rows` untruncated labelled texts totalling at most `max_bytes`.

    `labels` has columns `doc_id` and `label` (1 for high quality). Null labels are ignored and
    texts are deduplicated. With no labelled texts, the network scores every text as 0.5.
    """
    return train_network(
        *labelled_sample(documents, labels, max_rows, max_bytes), steps
    )


def score_quality(
    documents: DataFrame, network: Network, output: str = "score"
) -> DataFrame:
    """Add or overwrite the `output` column with each row's probability of being high quality.

    Texts are never truncated, and null texts are scored as empty strings. Rows are scored
    independently, so duplicates are preserved and empty input yields empty output.
    """

    @arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        batches = chunk_texts(texts, _BATCH_BYTES)
        return pa.array(
            np.concatenate([score_texts(batch, network) for batch in batches])
        )

    return documents.withColumn(output, predict_quality(sanitized_text()))
