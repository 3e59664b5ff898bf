"""Test decontamination against a dense SVD, a reference alignment and injected benchmark leaks."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tenderflow.llm import queries
from tenderflow.llm.decontamination import align, drop_contaminated, find_leaks
from tenderflow.llm.latent_space import FEATURES, Passages, fit_space, compute_idf
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    in_order,
    generate_text,
    collect_sorted_rows,
)

# Synthetic benchmark items and answers.
BENCHMARK_ITEMS = [
    (n, generate_text(500 + n, 20 + 4 * n), f"answer {n}") for n in range(20)
]
BENCHMARK_SCHEMA = "item_id long, text string, answer string"


def replace_words_by_mask(text: str, mask: str) -> str:
    """Replace words with a filler token wherever the repeating `mask` has a dot."""
    return " ".join(
        "hm" if mask[n % len(mask)] == "." else w for n, w in enumerate(text.split())
    )


def test_latent_space_matches_dense_svd(spark):
    texts = [generate_text(n, 70) for n in range(40)]
    benchmark_texts = [generate_text(n, 30) for n in range(35, 45)]
    docs_df = documents(spark, list(enumerate(texts))).select("text")
    idf = compute_idf(docs_df)
    space = fit_space(
        docs_df, Passages.of(pa.array(benchmark_texts)), idf, rank=6, passes=3
    )

    def count_features(input_texts):
        features = Passages.of(pa.array(input_texts)).features()
        blocks = features.reshape(len(features), 2, -1)
        is_present = np.zeros((len(features), 2, FEATURES), bool)
        np.put_along_axis(is_present, blocks, blocks > 0, axis=2)
        return is_present.sum(axis=1, dtype=np.float32)

    def build_tfidf_matrix(input_texts):
        tfidf = count_features(input_texts) * idf
        normalized = tfidf / np.linalg.norm(tfidf, axis=1)[:, None]
        return normalized[:, space.column > 0] / len(tfidf) ** 0.5

    has_feature = count_features(texts) > 0
    assert np.allclose(
        idf[1:], 1 + np.log((1 + len(has_feature)) / (1 + has_feature.sum(axis=0)[1:]))
    )
    stacked = np.vstack(
        [build_tfidf_matrix(texts), build_tfidf_matrix(benchmark_texts)]
    )
    singular_values = np.linalg.norm(stacked @ space.basis[1:], axis=0)
    assert singular_values == pytest.approx(np.linalg.svdvals(stacked)[:6], rel=1e-3)


def test_alignment_matches_dynamic_programming():
    rng = np.random.default_rng(0)
    passages = rng.integers(0, 6, (60, 32))
    regions = rng.integers(0, 6, (60, 64))
    alignments = align(passages, regions, 4)
    for passage, region, lcs_length, has_run in zip(
        passages, regions, *alignments, strict=True
    ):
        lcs_table, run_lengths = np.zeros((2, 33, 65), int)
        for i, j in np.ndindex(32, 64):
            is_match = passage[i] == region[j] != 0
            lcs_table[i + 1, j + 1] = max(
                lcs_table[i, j] + is_match, lcs_table[i, j + 1], lcs_table[i + 1, j]
            )
            run_lengths[i + 1, j + 1] = (run_lengths[i, j] + 1) * is_match
        assert (lcs_length, has_run) == (lcs_table.max(), run_lengths.max() >= 4)


@pytest.mark.parametrize("block_passages", [8192, 30])
def test_detects_quotes_and_paraphrases_without_false_positives(spark, block_passages):
    injected_texts = {
        100: BENCHMARK_ITEMS[0][1].upper().replace(" ", ",\n"),
        101: " ".join(BENCHMARK_ITEMS[15][1].split()[27:41]),
        102: replace_words_by_mask(BENCHMARK_ITEMS[2][1], "xxxxx."),
        103: replace_words_by_mask(BENCHMARK_ITEMS[3][1], "xx.") + " so: Answer 3!",
        104: replace_words_by_mask(BENCHMARK_ITEMS[3][1], "xx.") + " so: Answer 33!",
        105: " ".join(reversed(BENCHMARK_ITEMS[3][1].split())) + " answer 3",
    }
    rows = [
        (i, f"{generate_text(i, i * 7)} {text} {generate_text(-i, 9)}")
        for i, text in injected_texts.items()
    ]
    edge_case_items = [
        BENCHMARK_ITEMS[0],
        (50, None, None),
        (None, "", ""),
        (51, "one", None),
    ]
    benchmark_df = spark.createDataFrame(
        BENCHMARK_ITEMS + edge_case_items, BENCHMARK_SCHEMA
    )
    result_df = find_leaks(
        documents(spark, rows + EDGE_CASE_ROWS),
        benchmark_df,
        block_passages=block_passages,
    )
    result_rows = collect_sorted_rows(result_df, "doc_id", "leaks")
    assert len(result_rows) == len(rows + EDGE_CASE_ROWS)
    leaks = {
        (i, leak.item_id, leak.evidence)
        for i, doc_leaks in result_rows
        for leak in doc_leaks
    }
    assert leaks == {
        (100, 0, "quote"),
        (101, 15, "quote"),
        (102, 2, "overlap"),
        (103, 3, "answer"),
    }


def test_sample_leaks_agree_with_exhaustive_13_gram_search(spark, data_root):
    def read_ngrams(table_name, id_column):
        for row in pq.read_table(
            data_root / "sf0.1" / f"{table_name}.parquet"
        ).to_pylist():
            words = re.findall(r"[^\W_]+", row["text"].lower())
            yield row[id_column], zip(*(words[n:] for n in range(13)), strict=False)

    benchmark_ngrams = {
        ngram for _, ngrams in read_ngrams("benchmark", "item_id") for ngram in ngrams
    }
    expected_ids = {
        doc_id
        for doc_id, ngrams in read_ngrams("documents", "doc_id")
        if not benchmark_ngrams.isdisjoint(ngrams)
    }
    result_df = queries.benchmark_leaks(spark, str(data_root / "sf0.1")).filter(
        "contaminated"
    )
    actual_ids = {row.doc_id for row in result_df.collect()}
    assert (
        len(expected_ids) > 100
        and expected_ids <= actual_ids
        and len(actual_ids) <= 1.01 * len(expected_ids)
    )


def test_handles_empty_tables(spark):
    benchmark_df = spark.createDataFrame(BENCHMARK_ITEMS, BENCHMARK_SCHEMA).drop(
        "answer"
    )
    assert drop_contaminated(documents(spark, []), benchmark_df).collect() == []
    filtered_df = drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), benchmark_df.limit(0)
    )
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == in_order(
        EDGE_CASE_ROWS
    )
