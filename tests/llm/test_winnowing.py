"""Tests for winnowing against a pure-Python reference, and for its match detection guarantee."""

import random

from pyspark.sql.functions import col, lit, transform, xxhash64

from tenderflow.llm.winnowing import (
    fingerprint_documents,
    jaccard_similarity,
    select_minima,
    tokenize,
    winnow,
)
from tests.llm.made_up import EDGE_CASE_ROWS, documents, generate_text
from tests.support import physical_plan


def rolling_hashes(tokens: list[int], k: int) -> list[int]:
    """Hash each k-gram in one pass by removing the oldest token and adding the newest."""
    value, hashes = 0, []
    for position, token in enumerate(tokens and tokens + [0] * (k - len(tokens))):
        if position >= k:
            value ^= tokens[position - k] << (k - 1)
        value = ((value << 1 ^ token) + 2**63) % 2**64 - 2**63
        if position >= k - 1:
            hashes.append(value)
    return hashes


def winnowed(hashes: list[int], window_size: int) -> list[tuple[int, int]]:
    positions = range(len(hashes))
    starts = positions[: max(len(hashes) - window_size + 1, 1)]
    windows = (positions[start : start + window_size] for start in starts)
    selected = {min(window, key=lambda i: (hashes[i], -i)) for window in windows}
    return [(position, hashes[position]) for position in sorted(selected)]


def test_select_minima_matches_winnowing_paper_example(spark):
    hashes = [77, 74, 42, 17, 98, 50, 17, 98, 8, 88, 67, 39, 77, 74, 42, 17, 98]
    (minima,) = (
        spark.range(1).select(select_minima(lit([h << 32 for h in hashes]), 4)).first()
    )
    minima = [(position, value >> 32) for position, value in minima]
    assert minima == [(3, 17), (6, 17), (8, 8), (11, 39), (15, 17)]


def test_tokenize_ignores_case_and_whitespace_and_splits_cjk_characters(spark):
    (tokens,) = spark.range(1).select(tokenize(lit(" Été,\tX漢字 \n"))).first()
    assert tokens == ["été,", "x", "漢", "字"]


def test_edge_case_fingerprints_match_python_reference(spark):
    token_hashes = transform(tokenize(col("text")), lambda token: xxhash64(token))
    result_df = fingerprint_documents(
        documents(spark, [*EDGE_CASE_ROWS, (7, "same " * 40)]), 4, 5
    )
    rows = result_df.select("fingerprints", token_hashes).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    for fingerprints, hashes in rows:
        assert fingerprints == winnowed(rolling_hashes(hashes, 4), 5)


def test_detects_match_at_guarantee_threshold_with_correct_offset(spark):
    rng, rows = random.Random(1), []
    for seed in range(0, 1000, 5):
        prefix_lengths = rng.randint(0, 20), rng.randint(0, 20)
        first = f"{generate_text(seed + 1, prefix_lengths[0])} {generate_text(seed, 8)} {generate_text(seed + 2, 9)}"
        second = f"{generate_text(seed + 3, prefix_lengths[1])}\n{generate_text(seed, 8).upper()}  {generate_text(seed + 4, 9)}"
        rows.append((first, second, prefix_lengths[1] - prefix_lengths[0]))
    df = spark.createDataFrame(rows, "a string, b string, shift int")
    for first, second, shift in df.select(
        winnow(df.a), winnow(df.b), "shift"
    ).collect():
        assert {(position + shift, value) for position, value in first} & set(
            map(tuple, second)
        )


def test_jaccard_similarity_is_intersection_over_union(spark):
    rows = [([1, 2, 2, 3], [2, 3, 4]), ([], []), ([1], [])]
    df = spark.createDataFrame(rows, "a array<long>, b array<long>")
    assert [row[0] for row in df.select(jaccard_similarity(df.a, df.b)).collect()] == [
        0.5,
        1,
        0,
    ]


def test_empty_input_returns_no_rows_and_plan_has_no_python_udf_or_shuffle(spark):
    result_df = fingerprint_documents(documents(spark, []))
    assert result_df.collect() == []
    assert "Python" not in physical_plan(result_df) and "Exchange" not in physical_plan(
        result_df
    )
