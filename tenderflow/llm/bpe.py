"""Shuffle-free byte-level BPE encoding and decoding.

Each distinct pre-token is first looked up in a minimal perfect hash of the vocabulary. Misses fall
back to BPE merges over their bytes, lowest rank first. Merging uses a heap over a linked list, so
it stays O(n log n) even for a pre-token of a million bytes.
"""

from base64 import b64decode
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tenderflow.errors import InputError
from tenderflow.llm.arrays import list_array, chunk_texts
from tenderflow.llm.corpus import (
    read_vocabulary,
    limit_arrow_batch_size,
    sanitized_text,
)
from tenderflow.llm.perfect_hash import PerfectHash
from tenderflow.llm.splitting import pre_tokenize

# Per-task merge cache limits: maximum number of entries and maximum pre-token length in bytes.
_REMEMBERED, _REMEMBERED_BYTES = 1 << 17, 64


def load_ranks(
    spark: SparkSession, name: str, folder: str | None = None
) -> dict[bytes, int]:
    """Load a rank file with one base64 token and its rank per line. The rank is the token ID."""
    lines = filter(
        None, map(str.split, read_vocabulary(spark, name, folder).splitlines())
    )
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise InputError(f"{name} is not byte-level: some single bytes have no rank.")
    return ranks


def merge_bytes(ranks: dict[bytes, int], piece: bytes) -> tuple[int, ...]:
    """Encode a pre-token by repeatedly merging the lowest-ranked adjacent pair, leftmost on ties.

    Parts form a doubly linked list indexed by start offset. `ends` points to the next part and is 0
    once a part is merged into its predecessor; `prev` points back. Stale heap entries are skipped.
    """
    size, get_rank = len(piece), ranks.get
    ends = list(range(1, size + 1))
    prev = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, stop = heappop(heap)
        middle = ends[start]
        if 0 < middle < stop and ends[middle] == stop:
            ends[start], ends[middle], prev[stop] = stop, 0, start
            if start and (rank := get_rank(piece[prev[start] : stop])) is not None:
                heappush(heap, (rank, prev[start], stop))
            if (
                stop < size
                and (rank := get_rank(piece[start : ends[stop]])) is not None
            ):
                heappush(heap, (rank, start, ends[stop]))
    return tuple([ranks[piece[start:stop]] for start, stop in enumerate(ends) if stop])


def _encode_texts(
    texts: pa.Array, vocab_index: PerfectHash, merge: Callable[[bytes], tuple[int, ...]]
) -> pa.Array:
    pre_tokens, offsets = pre_tokenize(texts)
    dict_encoded = pre_tokens.dictionary_encode()
    direct_ids = vocab_index.lookup(dict_encoded.dictionary)
    misses = np.flatnonzero(direct_ids < 0)
    merged_ids = [
        merge(piece) for piece in dict_encoded.dictionary.take(misses).to_pylist()
    ]
    id_lists = pa.concat_arrays(
        [
            list_array(direct_ids, np.arange(len(direct_ids) + 1)),
            pa.array(merged_ids, pa.list_(pa.int32())),
        ]
    )
    list_indices = np.arange(len(direct_ids))
    list_indices[misses] = len(direct_ids) + np.arange(len(misses))
    ids_per_pre_token = id_lists.take(list_indices[dict_encoded.indices.to_numpy()])
    return list_array(
        ids_per_pre_token.values, ids_per_pre_token.offsets.to_numpy()[offsets]
    )


def encode(documents_df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Tokenize each row's full `text` into an `ids` column, replacing any existing one.

    Special tokens are treated as ordinary text. Null or empty text yields an empty array. Rows are
    encoded independently, so duplicates are preserved, other columns may be null, and an empty
    input yields an empty result.
    """
    limit_arrow_batch_size(documents_df.sparkSession)
    vocab_index = PerfectHash.of(
        {token: rank for token, rank in ranks.items() if token}
    )
    vocab_broadcast = documents_df.sparkSession.sparkContext.broadcast(
        (ranks, vars(vocab_index))
    )

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_index = PerfectHash(**vocab_broadcast.value[1])
        merge_uncached = partial(merge_bytes, vocab_broadcast.value[0])
        merge_cached = lru_cache(_REMEMBERED)(merge_uncached)

        def merge(piece: bytes) -> tuple[int, ...]:
            return (
                merge_cached(piece)
                if len(piece) <= _REMEMBERED_BYTES
                else merge_uncached(piece)
            )

        for texts in batches:
            yield pa.concat_arrays(
                [
                    _encode_texts(chunk, local_index, merge)
                    for chunk in chunk_texts(texts)
                ]
            )

    return documents_df.withColumn("ids", encode_udf(sanitized_text()))


def decode(encoded_df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode each row's `ids` into a binary `decoded` column, replacing any existing one.

    The output is binary because a slice of token IDs may end mid-character. An empty array yields
    empty bytes. The result is null if `ids` is null or contains a null or out-of-vocabulary ID.
    """
    limit_arrow_batch_size(encoded_df.sparkSession)
    id_to_token = {rank: token for token, rank in ranks.items()}
    vocab = pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())
    vocab_broadcast = encoded_df.sparkSession.sparkContext.broadcast(vocab)

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        tokens = vocab_broadcast.value
        ids = id_lists.values
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
        token_bytes = tokens.take(pc.if_else(in_range, ids, None))
        return pc.binary_join(
            pa.ListArray.from_arrays(
                id_lists.offsets, token_bytes, mask=id_lists.is_null()
            ),
            b"",
        )

    return encoded_df.withColumn("decoded", decode_udf("ids"))
