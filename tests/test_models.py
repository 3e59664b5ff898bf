"""Tests for model label leakage, partition invariance and LLM enrichment requests."""

import io
import json
import random
import urllib.error
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, when

from tenderflow.analytics.themes import description_themes
from tenderflow.errors import InputError
from tenderflow.jobs import enrich
from tenderflow.models import language_models, sectors
from tenderflow.models.amounts import estimate_amounts
from tenderflow.models.chances import sme_win_chance
from tenderflow.models.language_models import (
    ChatModel,
    HttpTransport,
    ModelResponseError,
    ScriptedTransport,
)
from tenderflow.models.text_classifier import TextClassifier
from tenderflow.operators.cleaning import identified_contracts
from tenderflow.operators.search import filter_keyword
from tenderflow.sources.keyed_table import KeyedTable
from tenderflow.sources.scratch import materialize
from tests.made_up import make_award, make_dataframe, numbered, write_table
from tests.support import (
    assert_same_rows,
    column,
    rows,
    inject_failure_after,
    make_sized_dataframe,
)

CUTOFF = date(2026, 1, 1)

# Synthetic purchase descriptions with their CPV codes, and site names to append to them.
CPV_BY_DESCRIPTION = {
    "Nettoyage des vitres": "90910000",
    "Collecte des déchets": "90510000",
    "Transport scolaire": "60130000",
    "Repas livrés": "55520000",
    "Logiciel comptable": "48440000",
}
SITES = ["du centre technique", "du groupe nautique", "du musée"]


@pytest.fixture(scope="module")
def contracts(spark):
    rng, records = random.Random(1), []
    for i in range(300):
        description = rng.choice(list(CPV_BY_DESCRIPTION))
        prefix = rng.choice(["", "Accord-cadre : "])
        records.append(
            make_award(
                f"M{i}",
                objet=f"{prefix}{description} {rng.choice(SITES)}",
                codeCPV=CPV_BY_DESCRIPTION[description],
                acheteur_id=str(i % 7),
                montant=rng.lognormvariate(10, 1),
                dureeRestanteMois=rng.choice([-5.0, 6.0, 30.0]),
                dateNotification=rng.choice(["2024-05-01", "2025-05-01", "2026-05-01"]),
                titulaire_categorie=rng.choice(["PME", "GE"]),
            )
        )
    return materialize(identified_contracts(make_dataframe(spark, records)), "example")


def test_saved_classifier_ignores_case_and_whitespace(spark, contracts, tmp_path):
    with pytest.raises(InputError, match="No trained model"):
        TextClassifier.load(spark, str(tmp_path))
    TextClassifier.train(contracts, "objet", "codeCPV").save(spark, str(tmp_path))
    texts = [("transport scolaire",), ("TRANSPORT \t Scolaire",), ("",), (None,)]
    classifier = TextClassifier.load(spark, str(tmp_path))
    predictions_df = classifier.predict(
        make_sized_dataframe(spark, texts, "t string"), "t"
    )
    lowercase, mixed_case, blank, missing = rows(
        predictions_df, "predicted", "confidence"
    )
    assert lowercase == mixed_case and lowercase[0] == "60130000"
    assert blank[0] in CPV_BY_DESCRIPTION.values() and blank[1] < lowercase[1]
    assert missing == (None, None)


def test_predictions_do_not_depend_on_held_out_labels(contracts):
    labels_df = contracts.selectExpr(
        "row_no AS label_id",
        "objet",
        "codeCPV AS sector",
        "dateNotification AS labeled_on",
    )
    masked_sector = when(col("labeled_on") < CUTOFF, col("sector")).otherwise(
        "unheard of"
    )
    predictions_df = sectors.held_out_predictions(
        labels_df.withColumn("sector", masked_sector), CUTOFF
    )
    expected_df = labels_df.filter(col("labeled_on") >= CUTOFF)
    assert_same_rows(
        predictions_df.drop("sector"), expected_df.select("label_id", "sector")
    )


def test_estimates_do_not_depend_on_held_out_amounts_or_partitioning(contracts):
    masked_amount = when(col("dateNotification") < CUTOFF, col("montant"))
    masked_df = contracts.withColumn("montant", masked_amount).repartition(3)
    assert_same_rows(
        *(estimate_amounts(df, CUTOFF).drop("montant") for df in (contracts, masked_df))
    )


def test_win_probability_does_not_depend_on_incumbent_or_partitioning(contracts):
    masked_category = when(col("dureeRestanteMois") != 6, col("titulaire_categorie"))
    masked_df = contracts.withColumn(
        "titulaire_categorie", masked_category
    ).repartition(3)
    assert_same_rows(
        *(sme_win_chance(df).drop("held_by_sme") for df in (contracts, masked_df))
    )


@pytest.mark.parametrize(("size", "chance"), [("PME", 1.0), ("GE", 0.0), (None, None)])
def test_win_probability_with_constant_holder_category(contracts, size, chance):
    constant_df = contracts.withColumn("titulaire_categorie", lit(size).cast("string"))
    assert set(column(sme_win_chance(constant_df), "chance")) == {chance}


@pytest.mark.parametrize("amount", [1.0, 5000.0, None])
def test_estimates_with_constant_amount(contracts, amount):
    constant_df = contracts.withColumn("montant", lit(amount).cast("double"))
    assert set(column(estimate_amounts(constant_df, CUTOFF), "estimate")) == {amount}


@pytest.mark.parametrize(("code", "division"), [("03000000", "03"), ("INCONNU", None)])
def test_division_imputation_with_constant_cpv_code(contracts, code, division):
    imputed_df = sectors.impute_cpv_division(
        contracts.withColumn("codeCPV", lit(code)), CUTOFF
    )
    assert set(column(imputed_df, "predicted")) == {division}


def test_themes_extract_purchases_and_ignore_sites_and_prefixes(contracts):
    themes = rows(
        description_themes(contracts), "theme", "division", "contracts", "keyword"
    )
    assert {theme: division for theme, division, *_ in themes} == {
        "nettoyage vitres": "90",
        "collecte dechets": "90",
        "transport scolaire": "60",
        "repas livres": "55",
        "logiciel comptable": "48",
    }
    assert sum(count for _, _, count, _ in themes) == 300
    assert all(
        filter_keyword(contracts, keyword).count() == count
        for *_, count, keyword in themes
    )


def test_themes_handle_ligatures_and_ignore_typos_and_unrelated_contracts(spark):
    counts = {
        "Gros œuvre": 6,
        "Tonte pelouses": 30,
        "Tonte peloses": 5,
        "Curage fossés": 4,
    }
    records = [
        make_award(f"{text} {n}", objet=text, codeCPV="45000000", acheteur_id=str(n))
        for text, count in counts.items()
        for n in range(count)
    ]
    contracts_df = identified_contracts(make_dataframe(spark, records))
    unrelated_df = spark.range(50_000).selectExpr(
        "string(id) AS uid", "'Divers' AS objet", "'03' AS codeCPV"
    )
    themes_df = description_themes(
        contracts_df.unionByName(unrelated_df, allowMissingColumns=True)
    )
    keywords = dict(rows(themes_df, "theme", "keyword"))
    assert sorted(keywords) == ["gros oeuvre", "tonte pelouses"]
    assert filter_keyword(contracts_df, keywords["gros oeuvre"]).count() == 6


def make_stub_chat_model(reply: str | None, name: str = "maker/model:1") -> ChatModel:
    """Create a stub model that returns the same canned reply to every prompt."""
    return ChatModel(name, ScriptedTransport([("", reply)]))


def test_enrichment_resumes_deduplicates_requests_and_compacts_cache(spark, tmp_path):
    texts = [f"Nettoyage {i}" for i in range(17)]
    records = [
        make_award(f"M{n}", objet=text) for n, text in enumerate([*texts, *texts, None])
    ]
    snapshot_path = write_table(
        tmp_path / "snapshot.parquet", "awards_raw", numbered(records)
    )
    cache_dir = str(tmp_path / "store")
    model = make_stub_chat_model('{"sector": "proprete"}')
    throttle = enrich.ThrottleConfig(
        parallel_requests=1, texts_per_file=1, files_per_commit=1
    )

    with inject_failure_after(KeyedTable, "commit"), pytest.raises(
        StreamingQueryException
    ):
        enrich.enrich(
            spark, snapshot_path, cache_dir, model, date(2026, 9, 13), throttle
        )
    result_df = enrich.enrich(
        spark, snapshot_path, cache_dir, model, date(2026, 9, 14), throttle
    )
    assert column(result_df, "sector") == ["proprete"] * 34 + [None]
    responses_df = enrich.open_response_cache(spark, cache_dir, model).read()
    assert [day.day for day in column(responses_df, "asked_on")] == [13] + [14] * 16
    assert len({Path(file).parent for file in responses_df.inputFiles()}) <= 3
    assert (
        enrich.open_response_cache(
            spark, cache_dir, make_stub_chat_model(None, "another/model")
        )
        .read()
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("reply", "sector"),
    [
        ('{"sector": "voirie", "confidence": 0.8}', "voirie"),
        (' ```json\r\n{\r\n"sector": "sante"}\r\n```\n', "sante"),
        ('```\n{"rejected": {"sector": "voirie"}, "sector": null}\n```', None),
    ],
)
def test_parses_replies_with_or_without_code_fence(reply, sector):
    assert make_stub_chat_model(reply).classify("text") == sector


@pytest.mark.parametrize(
    ("reply", "reason"),
    [
        (None, "timeout"),
        ("", "unreadable"),
        ("No idea.", "unreadable"),
        ('["voirie"]', "unreadable"),
        ('{"secteur": "voirie"}', "unreadable"),
        ('```json\n{"sector": "voirie", "reas', "unreadable"),
        ('{"sector": ["voirie"]}', "unknown_sector"),
    ],
)
def test_invalid_reply_raises_model_response_error(reply, reason):
    with pytest.raises(ModelResponseError, match=reason):
        make_stub_chat_model(reply).classify("text")


@pytest.fixture
def endpoint(monkeypatch):
    """Return a factory for clients whose mock endpoint returns the given replies or HTTP statuses.

    The URL, API key and replies are fake; no network requests are made.
    """

    def make_client(*replies):
        pending_replies, requests = list(replies), []

        def urlopen(request, timeout):
            requests.append(request)
            reply = pending_replies.pop(0)
            if isinstance(reply, int):
                raise urllib.error.HTTPError(request.full_url, reply, "", {}, None)
            return io.StringIO(
                json.dumps({"choices": [{"message": {"content": reply}}]})
            )

        monkeypatch.setattr(language_models.urllib.request, "urlopen", urlopen)
        monkeypatch.setenv("MODEL_KEY", "not-a-real-key")
        options = {"key_variable": "MODEL_KEY", "attempts": 3, "backoff_seconds": 0}
        return (
            ChatModel("test", HttpTransport("https://model.invalid/chat", **options)),
            requests,
        )

    return make_client


def test_client_retries_and_sends_api_key_and_text(endpoint):
    client, requests = endpoint(429, 503, '{"sector": "voirie"}')
    assert client.classify("a") == "voirie"
    assert requests[0].headers["Authorization"] == "Bearer not-a-real-key"
    assert json.loads(requests[-1].data)["messages"][-1]["content"] == "a"


@pytest.mark.parametrize(
    ("statuses", "message"), [([401], "401"), ([500] * 3, "3 attempts")]
)
def test_client_raises_on_auth_error_or_exhausted_retries(endpoint, statuses, message):
    client, _ = endpoint(*statuses)
    with pytest.raises(OSError, match=message):
        client.classify("a")
