"""Test the toxicity and quality classifiers on held-out labels and edge cases."""

import zlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tenderflow.llm import quality, queries
from tenderflow.llm.corpus import labelled_sample
from tenderflow.llm.quality import fit_quality, score_quality
from tenderflow.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.made_up import (
    TOXIC_WORDS,
    EDGE_CASE_ROWS,
    documents,
    in_order,
    generate_text,
    collect_sorted_rows,
)

LABELS_SCHEMA = "doc_id long, label int"


def held_out(spark, query, data_dir, label_column):
    labels_df = spark.read.parquet(str(data_dir / "labels.parquet"))
    scored_df = query(spark, str(data_dir)).where("held_out").join(labels_df, "doc_id")
    return np.array(scored_df.select("predicted", label_column).collect(), bool).T


def test_toxicity_on_held_out_labels(spark, data_root):
    predicted, is_toxic = held_out(
        spark, queries.toxicity_scores, data_root / "sf0.1", "toxic"
    )
    assert predicted[is_toxic].mean() > 0.85 and is_toxic[predicted].mean() > 0.97


def test_quality_on_held_out_labels(spark, data_root):
    predicted, is_high_quality = held_out(
        spark, queries.quality_scores, data_root / "sf0.1", "quality"
    )
    assert (
        predicted[is_high_quality].mean() > 0.98
        and predicted[~is_high_quality].mean() < 0.08
    )


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [(queries.toxicity_scores, 3, 1), (queries.quality_scores, 4, 2)],
)
def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, sample_dir, tmp_path, query, folds, fold
):
    labels = pq.read_table(sample_dir / "labels.parquet").to_pandas()
    is_held_out = [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in labels.doc_id
    ]
    labels.loc[is_held_out, ["quality", "toxic"]] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    docs_df = spark.read.parquet(str(sample_dir / "documents.parquet")).select(
        "doc_id", "text"
    )
    docs_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    baseline_df, modified_df = (
        query(spark, str(data_dir)) for data_dir in (sample_dir, tmp_path)
    )
    expected = dict(collect_sorted_rows(baseline_df, "doc_id", "score"))
    assert dict(collect_sorted_rows(modified_df, "doc_id", "score")) == pytest.approx(
        expected, abs=1e-5
    )


def test_labelled_sample_is_bounded_and_deduplicated(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (3, "a"),
        (4, "tie"),
        (5, "tie"),
        (6, None),
        (7, "?"),
        (1, "a"),
    ]
    labels = [
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 0),
        (5, 1),
        (6, 0),
        (7, None),
        (None, 1),
        (99, 1),
    ]
    input_dfs = documents(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    texts, sampled_labels = labelled_sample(*input_dfs, 10, 100)
    assert dict(zip(texts.to_pylist(), sampled_labels, strict=True)) == {
        "a": True,
        "": False,
    }
    assert len(labelled_sample(*input_dfs, 1, 100)[0]) == 1
    assert labelled_sample(*input_dfs, 10, 0)[0].to_pylist() == [""]


def test_detects_toxicity_at_end_of_long_text_and_keeps_edge_cases(spark):
    def make_training_text(n):
        return generate_text(
            n, 30 + n
        ) + f" {TOXIC_WORDS[n % 3]} so {TOXIC_WORDS[n % 2]}" * (n % 5 == 0)

    labels_df = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(300)], LABELS_SCHEMA
    )
    model = fit_toxicity(
        documents(spark, [(n, make_training_text(n)) for n in range(300)]), labels_df
    )
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (40, generate_text(1, 30_000) + " you GRIBBLER, snurgle" * 4),
        ],
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == in_order(
        EDGE_CASE_ROWS
    )


@pytest.mark.parametrize(
    ("fit", "score"),
    [(fit_toxicity, score_toxicity), (partial(fit_quality, steps=5), score_quality)],
)
def test_scoring_handles_edge_cases_single_class_and_empty_input(spark, fit, score):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    labels_df = spark.createDataFrame([(1, 0), (5, 0)], LABELS_SCHEMA)
    scores = collect_sorted_rows(
        score(docs_df, fit(docs_df, labels_df)), "doc_id", "score"
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= value < 0.5 for _, value in scores
    )
    assert dict(scores)[1] == dict(scores)[2]
    untrained_model = fit(docs_df, labels_df.limit(0))
    assert set(collect_sorted_rows(score(docs_df, untrained_model), "score")) == {
        (0.5,)
    }
    assert score(documents(spark, []), untrained_model).collect() == []


def test_chunks_cover_every_byte_and_overlap_by_filter_width():
    texts = ["", "a", generate_text(1, 500)]
    chunks = quality.Chunks.of(pa.array(texts))
    for text, rows in zip(
        texts, np.split(chunks.symbols, chunks.offsets[1:-1]), strict=True
    ):
        symbols = rows[:, : quality.CHUNK_STRIDE].ravel()
        assert bytes(symbols[symbols != quality.END_SYMBOL].tolist()) == text.encode()
        assert np.array_equal(
            rows[:-1, quality.CHUNK_STRIDE :], rows[1:, : quality.FILTER_BYTES]
        )
    assert np.add.reduceat(chunks.shares, chunks.offsets[:-1]) == pytest.approx(1)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    texts = pa.array([generate_text(1, 20), "!!"])
    labels = np.array([1, 0])
    network = {
        n: rng.normal(0, 0.2, v.shape) for n, v in quality.init_network(rng).items()
    }

    def compute_loss(overrides):
        return -np.log(
            np.abs(1 - labels - quality.score_texts(texts, network | overrides))
        ).mean()

    gradients = quality.compute_gradients(
        network, quality.Chunks.of(texts).symbols, labels
    )
    for name, gradient in gradients.items():
        epsilon = rng.normal(0, 1e-7, gradient.shape)
        loss_delta = compute_loss({name: network[name] + epsilon}) - compute_loss(
            {name: network[name] - epsilon}
        )
        assert loss_delta == pytest.approx(2 * (gradient * epsilon).sum(), rel=1e-3)
