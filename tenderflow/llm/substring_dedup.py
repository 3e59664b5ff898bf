"""Exact substring deduplication: remove all repeated byte strings of a given minimum length.

A corpus-wide suffix array does not fit on one machine, so the corpus is sharded such that identical
windows (substrings of the minimum length) are always co-located:

1. A window's anchor (minimizer) is the minimum hash of its n-grams. Consecutive windows with the
   same anchor form a segment. A segment whose anchor occurs only once cannot contain a duplicate.
2. Identical segments, keyed by anchor and a 64-bit digest, are marked as duplicates and reduced to
   one representative. This prevents a million copies of a page from skewing a single task.
3. Distinct segments are sharded by anchor, and each shard's Burrows-Wheeler transform identifies
   the repeated windows (see `burrows_wheeler`).
4. Skewed anchors with too many distinct segments, such as those at the edge of common boilerplate,
   restart from step 1 with longer anchors. This terminates because an anchor spanning the full
   window identifies a single distinct window.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    lit,
    octet_length,
    sort_array,
    struct,
)

from tenderflow.llm.arrays import (
    GOLDEN_GAMMA,
    chunk_batches,
    flatten_bytes,
    chunk_slices,
    concat_ranges,
    run_starts,
)
from tenderflow.llm.burrows_wheeler import find_repeated_ranges
from tenderflow.llm.corpus import (
    DOCUMENT_KEY,
    join_document_results,
    document_key,
    store,
    text_bytes,
)
from tenderflow.operators.joins import lookup_join

# Maximum number of windows per segment, and target shard size in bytes.
MAX_WINDOWS = 256
SHARD_BYTES = 60_000

_CHUNK_BYTES = 1 << 16
_POSITION_KEY = ["document", "offset", "start"]


def _ngram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes by repeatedly doubling the hashed span."""
    hashes = (data.astype(np.uint64) + 1) * GOLDEN_GAMMA
    span = 1
    while span < length:
        step = min(span, length - span)
        mixed = (hashes ^ hashes >> 29) * GOLDEN_GAMMA
        hashes = mixed[:-step] + hashes[step:]
        span = span + step
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _extract_segments(
    batch: pa.RecordBatch, window: int, anchor_length: int
) -> pa.RecordBatch:
    data, offsets = flatten_bytes(batch["text"])
    hashes = _ngram_hashes(data, anchor_length)
    anchors = _sliding_minima(hashes, window - anchor_length + 1)
    window_ends = offsets[1:] - window + 1
    split_mask = np.append(run_starts(anchors), True)
    split_mask[offsets[:-1]] = split_mask[window_ends] = True
    boundaries = np.flatnonzero(split_mask)

    # In periodic text the anchor may never change, so split long runs.
    n_segments = -(-np.diff(boundaries) // MAX_WINDOWS)
    starts = np.repeat(boundaries[:-1], n_segments) + MAX_WINDOWS * concat_ranges(
        0, n_segments
    )
    stops = np.append(starts[1:], len(anchors)) + window - 1
    row = np.searchsorted(offsets, starts, "right") - 1
    within_text = starts < window_ends[row]
    row = row[within_text]
    starts = starts[within_text]
    stops = stops[within_text]

    # A segment can contain an internal duplicate only if its anchor recurs in a later window.
    anchor_hits = np.flatnonzero(hashes[window - anchor_length :] == anchors)
    anchor_recurs = np.searchsorted(anchor_hits, stops - window + 1) > np.searchsorted(
        anchor_hits, starts + 1
    )

    raw = data.tobytes()
    spans = zip(starts.tolist(), stops.tolist(), strict=True)
    digests = np.array(
        [xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in spans], np.uint64
    )
    return pa.record_batch(
        {
            "document": batch["document"].take(row),
            "offset": batch["offset"].take(row),
            "start": (starts - offsets[row]).astype(np.int32),
            "length": (stops - starts).astype(np.int32),
            "anchor": anchors[starts].view(np.int64),
            "digest": digests.view(np.int64),
            "sightings": 1 + anchor_recurs.astype(np.int32),
        }
    )


def _shared_segments(
    fragments: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Return metadata, without the text, for segments whose anchor occurs more than once."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, _CHUNK_BYTES):
            yield _extract_segments(batch, window, anchor_length)

    fields = (
        "offset int, start int, length int, anchor long, digest long, sightings int"
    )
    segments = store(
        fragments.mapInArrow(segment_batches, f"{DOCUMENT_KEY}, {fields}"), "segments"
    )
    recurring = (
        segments.groupBy("anchor").agg(F.sum("sightings").alias("n")).filter("n > 1")
    )
    return store(
        lookup_join(segments, recurring, ["anchor"], _POSITION_KEY, "left_semi"),
        "shared",
    )


def _candidate_segments(
    fragments: DataFrame, distinct_segments: DataFrame
) -> DataFrame:
    """Fetch the distinct segments and text of anchors with at least one non-duplicated segment."""
    anchors = (
        distinct_segments.groupBy("anchor")
        .agg(count("*").alias("rivals"), F.min("copies").alias("fewest"))
        .filter("fewest = 1")
    )
    candidate_spans = (
        lookup_join(distinct_segments, anchors, ["anchor"], ["digest"])
        .groupBy("document", "offset")
        .agg(
            collect_list(struct("start", "length", "anchor", "rivals")).alias("wanted")
        )
    )

    def extract_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            row = np.repeat(np.arange(len(batch)), batch["wanted"].value_lengths())
            start, length, anchor, n_segments = batch["wanted"].flatten().flatten()
            texts = batch["text"].to_pylist()
            spans = zip(
                row.tolist(), start.to_pylist(), length.to_pylist(), strict=True
            )
            yield pa.record_batch(
                {
                    "document": batch["document"].take(row),
                    "offset": pc.add(batch["offset"].take(row), start),
                    "text": pa.array(
                        [texts[r][a : a + n] for r, a, n in spans], pa.binary()
                    ),
                    "anchor": anchor,
                    "rivals": n_segments,
                }
            )

    joined = fragments.join(
        candidate_spans.hint("shuffle_hash"), ["document", "offset"]
    )
    schema = f"{DOCUMENT_KEY}, offset int, text binary, anchor long, rivals long"
    return store(joined.mapInArrow(extract_text, schema), "contested")


def _shard_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by anchor into shards, keeping each anchor's rows together."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        bounds = np.flatnonzero(np.append(run_starts(rows["anchor"].to_numpy()), True))
        sizes = np.add.reduceat(pc.binary_length(rows["text"]).to_numpy(), bounds[:-1])
        shards = [
            rows[bounds[s.start] : bounds[s.stop]]
            for s in chunk_slices(sizes, SHARD_BYTES)
        ]
        yield from shards[:-1]
        pending = shards[-1:]
    yield from pending


def _search_shards(segments: DataFrame, window: int) -> DataFrame:
    """Find the repeated ranges of each `document` using a Burrows-Wheeler transform per shard."""

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shard_by_anchor(batches):
            row, start, stop = find_repeated_ranges(
                *flatten_bytes(shard["text"]), window
            )
            offset = shard["offset"].to_numpy()[row]
            yield pa.record_batch(
                {
                    "document": shard["document"].take(row),
                    "start": (offset + start).astype(np.int32),
                    "stop": (offset + stop).astype(np.int32),
                }
            )

    by_anchor = (
        segments.drop("rivals").repartition("anchor").sortWithinPartitions("anchor")
    )
    return by_anchor.mapInArrow(find_repeats, f"{DOCUMENT_KEY}, start int, stop int")


def _find_corpus_repeats(
    documents: DataFrame, window: int, max_segments_per_anchor: int
) -> DataFrame:
    """Return possibly overlapping (`document`, `start`, `stop`) ranges covering all duplicates."""
    fragments = documents.select(
        document_key(), lit(0).alias("offset"), text_bytes().alias("text")
    )
    fragments = fragments.filter(octet_length("text") >= window)
    range_dfs = []
    slack = window * 4 // 5
    while True:
        shared = _shared_segments(fragments, window, anchor_length=window - slack)
        distinct_segments = shared.groupBy("anchor", "digest").agg(
            count("*").alias("copies"),
            F.min(struct(*_POSITION_KEY, "length")).alias("first"),
        )
        distinct_segments = store(
            distinct_segments.select("anchor", "digest", "copies", "first.*"), "forms"
        )
        duplicates = lookup_join(
            shared,
            distinct_segments.filter("copies > 1"),
            ["anchor", "digest"],
            _POSITION_KEY,
            "left_semi",
        )
        candidates = _candidate_segments(fragments, distinct_segments)
        is_skewed = (col("rivals") > max_segments_per_anchor) & lit(slack > 0)
        range_dfs += [
            _search_shards(candidates.filter(~is_skewed), window),
            duplicates.selectExpr(
                "document", "offset + start", "offset + start + length"
            ),
        ]
        fragments = candidates.filter(is_skewed).select("document", "offset", "text")
        slack = slack // 8
        if fragments.isEmpty():
            return reduce(DataFrame.union, range_dfs)


def _remove_ranges(text: bytes, ranges: list[dict[str, int]]) -> dict:
    """Remove `ranges` (sorted by start), returning the remaining bytes and the merged spans."""
    kept_parts, merged, cursor = [], [], 0
    for span in ranges:
        if not merged or span["start"] > cursor:
            kept_parts.append(text[cursor : span["start"]])
            merged.append(span)
        merged[-1]["stop"] = cursor = max(cursor, span["stop"])
    return {
        "kept_bytes": b"".join([*kept_parts, text[cursor:]]),
        "removed_spans": merged,
    }


def remove_repeated_substrings(
    documents: DataFrame, min_length: int = 200, max_segments_per_anchor: int = 1024
) -> DataFrame:
    """Remove every substring of at least `min_length` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never cross document boundaries. Adds or overwrites `removed_spans` (merged ranges with
    `start` and `stop` as UTF-8 byte offsets) and `kept_bytes`. `max_segments_per_anchor` limits the
    distinct segments that one anchor contributes to a shard and does not affect the result.

    Null and empty texts yield no bytes and no spans. Identical rows count as duplicates of each
    other, doc_id may be null, and empty input yields empty output.
    """
    if (
        min_length < 1
        or max_segments_per_anchor * (min_length + MAX_WINDOWS) >= 1 << 21
    ):
        raise ValueError(
            "min_length must be positive, and a shard must stay below 2 MiB."
        )
    sorted_ranges = sort_array(collect_list(struct("start", "stop"))).alias("covered")
    doc_ranges = (
        _find_corpus_repeats(documents, min_length, max_segments_per_anchor)
        .groupBy("document")
        .agg(sorted_ranges)
    )

    @arrow_udf("kept_bytes binary, removed_spans array<struct<start: int, stop: int>>")
    def remove_spans(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = (
            _remove_ranges(t.as_py(), r.as_py() or [])
            for t, r in zip(texts, ranges, strict=True)
        )
        return pa.array(
            rows, pa.struct({"kept_bytes": pa.binary(), "removed_spans": ranges.type})
        )

    result = remove_spans(text_bytes(), "covered")
    outputs = {name: result[name] for name in ("removed_spans", "kept_bytes")}
    return join_document_results(documents, store(doc_ranges, "covered"), outputs)
