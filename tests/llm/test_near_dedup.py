"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tenderflow.llm import queries, queries_sql
from tenderflow.llm.minhash import probe_order, shingle_sets, compute_signature
from tenderflow.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    perturb_text,
    in_order,
    generate_text,
    collect_sorted_rows,
)
from tests.support import QueryResult


def shingles(text: str | None, size: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    } - {()}


def brute_force(texts: dict[int, str], shingle_size: int) -> list[tuple]:
    doc_shingles = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(
        sorted(doc_shingles, key=lambda doc_id: len(doc_shingles[doc_id])), 2
    ):
        if doc_shingles[a] and 5 * len(doc_shingles[a]) >= 4 * len(doc_shingles[b]):
            if 9 * len(doc_shingles[a] & doc_shingles[b]) >= 4 * (
                len(doc_shingles[a]) + len(doc_shingles[b])
            ):
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
    return in_order(
        (i, len(doc_shingles[i]), min(components[i]), i == min(components[i]))
        for i in texts
    )


@pytest.mark.parametrize("n_words", [9, 90, 9000])
def test_minhash_signatures_estimate_jaccard_similarity(n_words):
    probes, estimates = probe_order(512), []
    for trial in range(30):
        words = [f"{trial}-{n}" for n in range(n_words)]
        texts = [" ".join(words[: n_words * 2 // 3]), " ".join(words[n_words // 3 :])]
        signature_a, signature_b = (
            compute_signature(hashes, probes)
            for hashes in shingle_sets(pa.array(texts), 1)
        )
        assert signature_a.all() and signature_b.all()
        estimates.append(np.mean(signature_a == signature_b))
    assert np.mean(estimates) == pytest.approx(1 / 3, abs=0.02)
    assert np.std(estimates) < 0.04


def test_matches_brute_force_near_similarity_threshold(spark, no_broadcast):
    words = [f"w{n}" for n in range(400)]
    texts = [perturb_text(generate_text(0, 200), seed, 0.05) for seed in range(120)]
    texts += [
        f"{generate_text(1, 60)} {generate_text(seed, 4 + seed % 25)}"
        for seed in range(10, 110)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 200, 10)]
    # The first pair is exactly at the Jaccard threshold, and the second pair is just below it.
    texts += ["a b c d e", "A\tb c d e f", "p q r s", "p q r s t"]
    texts_by_id = {(7919 * n) % 1000: text for n, text in enumerate(texts)}
    result_df = group_near_duplicates(
        documents(spark, list(texts_by_id.items())), shingle_words=2
    )
    assert collect_sorted_rows(result_df, "*") == brute_force(texts_by_id, 2)


def test_handles_edge_cases(spark):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (20, ""),
            (21, "ONE"),
            (22, generate_text(7, 81)),
            (23, "Öne"),
        ],
    )
    groups = set(
        collect_sorted_rows(
            group_near_duplicates(docs_df), "doc_id", "component_id", "kept"
        )
    )
    assert {row for row in groups if row[0] != row[1]} == {
        (21, 4, False),
        (22, 6, False),
    }
    assert {(1, 1, True), (2, 2, True), (20, 20, True), (None, None, True)} <= groups

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == in_order(
        {*EDGE_CASE_ROWS, (20, ""), (23, "Öne")}
    )


def test_matches_brute_force_and_sql_on_sample_data(spark, sample_dir, sample_texts):
    result = QueryResult.of(queries.near_duplicates(spark, str(sample_dir)), sample_dir)
    assert in_order(result.rows) == brute_force(sample_texts, 2)
    result.assert_matches_sql(queries_sql.NEAR_DUPLICATES)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
