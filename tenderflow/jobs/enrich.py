"""Classify contract descriptions with an external LLM, caching responses to avoid repeat costs."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2, when

from tenderflow.errors import InputError
from tenderflow.models.language_models import (
    ChatModel,
    ModelResponseError,
    ScriptedTransport,
)
from tenderflow.operators.cleaning import identified_contracts
from tenderflow.operators.joins import lookup_join
from tenderflow.sources import files
from tenderflow.sources.keyed_table import KeyedTable
from tenderflow.sources.scratch import materialize, new_scratch_path
from tenderflow.sources.sinks import sink_parquet
from tenderflow.sources.snapshots import scan_snapshot, scan_table
from tenderflow.streaming.runner import (
    TriggerConfig,
    create_file_stream_reader,
    for_each_batch,
)

REQUEST_SCHEMA = "digest string, objet string"
RESPONSE_SCHEMA = "digest string, sector string, status string"
STATUS_ANSWERED = "answered"
SECTORS_TABLE = "sectors.parquet"

# Scripted responses are serialized with every task, so larger scripts are rejected.
MAX_SCRIPTED_RESPONSES = 10_000


@dataclass(frozen=True)
class ThrottleConfig:
    """Limits on request concurrency and on the uncommitted work lost if a run is interrupted."""

    parallel_requests: int = 8
    texts_per_file: int = 1000
    files_per_commit: int = 100


def load_scripted_model(
    spark: SparkSession, responses_path: str, run_no: int
) -> ChatModel:
    """Load a model that replays one run from a response table (reply_id, run_no, cue, reply)."""
    responses_df = scan_table(
        spark,
        responses_path,
        "Table of replies",
        ("reply_id", "run_no", "cue", "reply"),
    )
    run_df = responses_df.filter(col("run_no") == run_no).orderBy("reply_id")
    rows = run_df.take(MAX_SCRIPTED_RESPONSES + 1)
    if len(rows) > MAX_SCRIPTED_RESPONSES:
        raise InputError(
            f"{responses_path} has more than {MAX_SCRIPTED_RESPONSES} replies for one run."
        )
    return ChatModel(
        "scripted", ScriptedTransport([(row.cue, row.reply) for row in rows])
    )


def open_response_cache(
    spark: SparkSession, output_dir: str, model: ChatModel
) -> KeyedTable:
    """Open the auto-compacting cache of this model's latest responses, keyed by text digest."""
    cache_dir = files.join(output_dir, "answers", quote(model.name, safe=""))
    return KeyedTable(spark, cache_dir, ["digest"], f"{RESPONSE_SCHEMA}, asked_on date")


def _query_model(
    requests_df: DataFrame, model: ChatModel, parallel_requests: int
) -> DataFrame:
    def classify_text(text: str) -> dict:
        try:
            return {"sector": model.classify(text), "status": STATUS_ANSWERED}
        except ModelResponseError as exc:
            return {"status": str(exc)}

    def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(dict.fromkeys(("digest", "sector", "status"), pa.string()))
        for batch in batches:
            rows = [row | classify_text(row["objet"]) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return requests_df.repartition(parallel_requests, "digest").mapInArrow(
        classify_batches, RESPONSE_SCHEMA
    )


def _process_requests(
    requests_df: DataFrame,
    cache: KeyedTable,
    model: ChatModel,
    day: date,
    throttle: ThrottleConfig,
) -> None:
    """Stage requests as small files, stream them through the model, and cache the responses."""
    spark = requests_df.sparkSession
    base_commit_id = cache.last_commit() or 0
    queue_dir = new_scratch_path(spark, "questions")
    trigger = TriggerConfig(throttle.files_per_commit)
    requests_df.write.option("maxRecordsPerFile", throttle.texts_per_file).parquet(
        queue_dir
    )

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        responses_df = _query_model(batch_df, model, throttle.parallel_requests)
        cache.commit(
            base_commit_id + batch_number, responses_df.withColumn("asked_on", lit(day))
        )

    stream_df = create_file_stream_reader(spark, REQUEST_SCHEMA, trigger).parquet(
        files.escape_glob(queue_dir)
    )
    for_each_batch(
        stream_df, process_batch, new_scratch_path(spark, "progress"), trigger
    )


def enrich(
    spark: SparkSession,
    snapshot: str,
    output_dir: str,
    model: ChatModel,
    day: date,
    throttle: ThrottleConfig = ThrottleConfig(),
) -> DataFrame:
    """Classify each contract's description by sector, then write and return the result.

    Descriptions are deduplicated, and only those without a cached successful response are sent.
    Responses are committed per micro-batch, so an interrupted run resumes with the remaining texts.

    `status` is 'answered' on success (including "no sector"), or else the failure reason:
    'timeout', 'unreadable' or 'unknown_sector'. Failed requests are retried on the next run.
    `asked_on` is the `day` of the most recent attempt. Blank descriptions are never sent.
    """
    raw_df = scan_snapshot(spark, snapshot, ["uid", "donneesActuelles", "objet"])
    digest = when(col("objet") != "", sha2("objet", 256)).alias("digest")
    descriptions_df = materialize(
        identified_contracts(raw_df).select("uid", "objet", digest), "texts"
    )
    cache = open_response_cache(spark, output_dir, model)
    answered_df = cache.read().filter(col("status") == STATUS_ANSWERED)
    texts_df = descriptions_df.select("digest", "objet").dropna().distinct()
    _process_requests(
        texts_df.join(answered_df, "digest", "left_anti"), cache, model, day, throttle
    )

    sectors_df = lookup_join(
        descriptions_df, cache.read(), ["digest"], ["uid"], "left"
    ).select("uid", "sector", "status", lit(model.name).alias("model"), "asked_on")
    return sink_parquet(sectors_df, files.join(output_dir, SECTORS_TABLE))
