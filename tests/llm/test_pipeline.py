"""Test that each pipeline stage removes exactly the expected content."""

from pyspark.sql.functions import col, length

import corpus_pipeline
from tenderflow.llm.corpus import store
from tests.llm.made_up import (
    TOXIC_WORDS,
    EDGE_CASE_ROWS,
    documents,
    in_order,
    generate_text,
    collect_sorted_rows,
)

BOILERPLATE = generate_text(900, 12)
ITEM = generate_text(901, 30)

CLEAN = [(n, generate_text(n, 40)) for n in range(100, 300)]
TOXIC = [
    (n, f"{generate_text(n, 40)} {' '.join(TOXIC_WORDS)}") for n in range(300, 340)
]
WITH_BOILERPLATE = [(n, f"{generate_text(n, 40)}\n{BOILERPLATE}") for n in (400, 401)]
EXACT_COPY = (402, generate_text(100, 40))
NEAR_COPY = (403, generate_text(101, 41))
CONTAMINATED_DOCUMENT = (404, f"{generate_text(404, 50)} {ITEM}")


def write_tables(spark, data_dir, rows):
    labels = [(n, 0) for n, _ in CLEAN] + [(n, 1) for n, _ in TOXIC]
    tables = {
        "documents": documents(spark, rows).withColumn(
            "n_chars", length("text").cast("long")
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame([(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(data_dir / f"{name}.parquet"))
    return spark.read.parquet(str(data_dir / "documents.parquet"))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    valid_rows = CLEAN + EDGE_CASE_ROWS
    deduplicated_rows = [WITH_BOILERPLATE[0], (401, generate_text(401, 40))]
    expected = {
        "toxicity": [
            *valid_rows,
            *WITH_BOILERPLATE,
            EXACT_COPY,
            NEAR_COPY,
            CONTAMINATED_DOCUMENT,
        ],
        "line_dedup": [
            *valid_rows,
            *deduplicated_rows,
            NEAR_COPY,
            CONTAMINATED_DOCUMENT,
        ],
        "near_dedup": [*set(valid_rows), *deduplicated_rows, CONTAMINATED_DOCUMENT],
        "decontamination": [*set(valid_rows), *deduplicated_rows],
    }
    docs_df = write_tables(spark, tmp_path, expected["toxicity"] + TOXIC)
    *filter_stages, (_, tokenization_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_dtypes = docs_df.dtypes
        docs_df = store(stage(spark, docs_df, str(tmp_path)), name)
        assert docs_df.dtypes == input_dtypes
        assert collect_sorted_rows(docs_df, "doc_id", "text") == in_order(
            expected[name]
        ), name

    tokenized_df = tokenization_stage(spark, docs_df, str(tmp_path))
    actual = collect_sorted_rows(
        tokenized_df, "doc_id", col("n_tokens") > 0, "round_trips"
    )
    assert actual == in_order(
        (n, bool(text), True) for n, text in expected["decontamination"]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
