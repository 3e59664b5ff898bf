"""Tests for substring deduplication against a brute-force count of every sliding window."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenderflow.llm import queries, queries_sql
from tenderflow.llm.burrows_wheeler import bounded_lcp_array, suffix_array
from tenderflow.llm.substring_dedup import remove_repeated_substrings
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    perturb_text,
    in_order,
    generate_text,
    collect_sorted_rows,
)
from tests.support import QueryResult


def brute_force(rows, length: int) -> list[tuple]:
    """Return the expected doc_id, removed spans and retained bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [hash(t[i : i + length]) for i in range(len(t) - length + 1)] for t in texts
    ]
    counts = Counter(h for doc_hashes in window_hashes for h in doc_hashes)
    results = []
    for (doc_id, _), text, doc_hashes in zip(rows, texts, window_hashes, strict=True):
        mask = bytearray(len(text))
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                mask[start : start + length] = b"x" * length
        kept_bytes = bytes(
            byte for byte, removed in zip(text, mask, strict=True) if not removed
        )
        results.append(
            (doc_id, [match.span() for match in re.finditer(b"x+", mask)], kept_bytes)
        )
    return in_order(results)


def run_substring_dedup(spark, rows, *args) -> list[tuple]:
    result_df = remove_repeated_substrings(documents(spark, rows), *args)
    actual = collect_sorted_rows(
        result_df, "doc_id", "removed_spans", "kept_bytes", "covered"
    )
    assert all(extra == "extra" for *_, extra in actual)
    return in_order(
        (i, list(map(tuple, spans)), bytes(kept_bytes))
        for i, spans, kept_bytes, _ in actual
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=30), min_size=1, max_size=5), st.integers(1, 12))
def test_suffix_and_bounded_lcp_arrays_match_brute_force(strings, bound):
    suffixes = [
        (s[start:], n) for n, s in enumerate(strings) for start in range(len(s) + 1)
    ]
    symbols = np.array(
        [ord(suffix[0]) if suffix else 0 for suffix, _ in suffixes], np.uint16
    )
    order = suffix_array(symbols)
    assert [suffixes[start] for start in order] == sorted(suffixes)
    sorted_suffixes = ["", *(suffix for suffix, _ in sorted(suffixes))]
    expected = [
        min(len(os.path.commonprefix(sorted_suffixes[i : i + 2])), bound)
        for i in range(len(order))
    ]
    assert bounded_lcp_array(symbols[order - 1], bound).tolist() == expected


def test_edge_cases_and_duplicates_at_length_threshold(spark):
    at_threshold, too_short, split_text = (
        generate_text(n, 99).encode("ascii", "ignore").decode() for n in (1, 2, 3)
    )
    rows = [
        *EDGE_CASE_ROWS,
        (10, f"<{at_threshold[:200]}>{too_short[:199]}!"),
        (11, f"[{at_threshold[:200]}]{too_short[:199]}?"),
        (12, split_text[:150]),
        (13, split_text[150:300]),
        (14, split_text[:300]),
        (15, "z" * 201),
        (16, "y" * 200),
    ]
    result = run_substring_dedup(spark, rows)
    assert result == brute_force(rows, 200)
    spans_by_doc = {doc_id: spans for doc_id, spans, _ in result}
    assert [spans_by_doc[i] for i in (10, 14, 15, 16)] == [
        [(1, 201)],
        [],
        [(0, 201)],
        [],
    ]


@pytest.mark.parametrize(("length", "max_rivals"), [(200, 1024), (90, 2)])
def test_finds_all_duplicates_with_skewed_anchors(
    spark, no_broadcast, settings, length, max_rivals
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    shared_text = generate_text(0, 40)
    rows = [
        (i, f"{generate_text(i % 40, 15)} {shared_text} {generate_text(100 + i, 30)}")
        for i in range(60)
    ]
    rows += [
        (100 + i, perturb_text(generate_text(1000, 300), i, 0.02)) for i in range(30)
    ]
    assert run_substring_dedup(spark, rows, length, max_rivals) == brute_force(
        rows, length
    )


def test_sample_matches_brute_force_and_reference_sql(spark, sample_dir, sample_texts):
    expected = []
    for doc_id, spans, kept_bytes in brute_force(list(sample_texts.items()), 200):
        size = len(sample_texts[doc_id].encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append((doc_id, size, size - len(kept_bytes), len(spans), digest))
    result = QueryResult.of(
        queries.repeated_substrings(spark, str(sample_dir)), sample_dir
    )
    assert in_order(result.rows) == in_order(expected)
    result.assert_matches_sql(queries_sql.REPEATED_SUBSTRINGS)


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, []) == []
