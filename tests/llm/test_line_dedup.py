"""Test the suffix array against a naive sort and line deduplication against a sequential scan."""

import os
import random
from itertools import pairwise

import pytest
from pyspark.sql.functions import length

from tenderflow.llm import queries
from tenderflow.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from tenderflow.llm.suffix_array import rank_suffixes, build_suffix_array
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    in_order,
    generate_text,
    collect_sorted_rows,
)


def brute_force(
    texts: dict[int, str], min_lines: int, min_line_bytes: int
) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(texts.items()):
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
        for start in range(len(nonblank_indices)):
            for size in {min_lines, 1}:
                run_indices = nonblank_indices[start : start + size]
                run = (size, *(lines[index] for index in run_indices))
                is_long_line = size == 1 and len(run[1].encode()) >= min_line_bytes
                if (len(run_indices) == min_lines or is_long_line) and run in seen:
                    removed_indices.update(run_indices)
                seen.add(run)
        for prev_index, next_index in pairwise(nonblank_indices):
            if {prev_index, next_index} <= removed_indices:
                removed_indices.update(range(prev_index, next_index))
        results.append(
            (
                doc_id,
                "\n".join(
                    line for n, line in enumerate(lines) if n not in removed_indices
                ),
            )
        )
    return in_order(results)


def test_suffix_array_is_sorted_with_exact_lcp_lengths(spark):
    rng = random.Random(0)
    sequences = [
        rng.choices([0, 1, 2], [8, 1, 1], k=rng.randint(1, 23)) for _ in range(40)
    ]
    rows = [
        (doc_id, pos, symbol, len(sequence) - pos, len(sequence))
        for doc_id, sequence in enumerate(sequences)
        for pos, symbol in enumerate(sequence)
    ]
    schema = "document int, pos int, symbol long, remaining int, length int"
    suffixes_df = spark.createDataFrame(rows, schema)
    entries = build_suffix_array(rank_suffixes(suffixes_df)).orderBy("index").collect()
    suffixes = [
        tuple(sequences[entry.first.document][entry.first.pos :]) for entry in entries
    ]
    assert suffixes == sorted({tuple(s[i:]) for s in sequences for i in range(len(s))})
    adjacent_pairs = zip([(), *suffixes], suffixes, strict=False)
    assert [e.common for e in entries] == [
        len(os.path.commonprefix(pair)) for pair in adjacent_pairs
    ]
    assert sum(entry.copies for entry in entries) == len(rows)


@pytest.mark.parametrize("min_lines", [1, 3, 6])
def test_matches_brute_force_on_short_random_documents(
    spark, no_broadcast, settings, min_lines
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": str(min_lines != 3)})
    rng = random.Random(min_lines)
    lines = ["a", "b", "c", "", " ", "long line", "once"]
    texts = {
        doc_id: "\n".join(
            rng.choices(lines, [9, 6, 1, 1, 1, 1, 0.2], k=rng.randint(0, 9))
        )
        for doc_id in range(150)
    }
    result_df = remove_repeated_lines(
        documents(spark, list(texts.items())), min_lines, 8
    )
    assert collect_sorted_rows(result_df, "doc_id", "text") == brute_force(
        texts, min_lines, 8
    )


def test_preserves_edge_cases_and_removes_maximal_runs(spark):
    rows = [*EDGE_CASE_ROWS, (30, "a\nb\nc"), (31, "x\na\n\nb\nc\nb")]
    result_df = remove_repeated_lines(documents(spark, rows))
    assert collect_sorted_rows(result_df, "doc_id", "text") == in_order(
        [*rows[:-1], (31, "x\nb")]
    )
    assert result_df.filter("doc_id = 31").select("removed_runs", "runs").first() == (
        [(1, 5)],
        "extra",
    )


def test_drops_fully_duplicated_documents_and_updates_n_chars(spark):
    line = generate_text(1, 12)
    rows = [(1, line), (2, f"{line}\n"), (3, f"é\n{line}"), (4, ""), (5, None)]
    docs_df = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    deduplicated_df = drop_repeated_lines(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(1, line, len(line)), (3, "é", 1), (4, "", 0), (5, None, None)]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "n_chars") == expected


def test_matches_brute_force_on_sample_data(spark, sample_dir, sample_texts):
    result_df = queries.repeated_lines(spark, str(sample_dir))
    assert collect_sorted_rows(result_df, "doc_id", "text") == brute_force(
        sample_texts, 2, 32
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
