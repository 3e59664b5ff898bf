"""Test ML queries for prediction coverage and model quality on held-out data."""

import math
import statistics
from collections import defaultdict
from datetime import date

import pytest

from tenderflow.plans import shared_sql as sql
from tests.support import assert_same_rows, parametrize_queries, word_set

LABELS_SUBQUERY = (
    "(SELECT * FROM sector_labels WHERE objet IS NOT NULL AND sector IS NOT NULL)"
)
BEFORE_CUTOFF_FILTER = "dateNotification < DATE '2026-01-01'"


def accuracy(pairs) -> float:
    return statistics.mean(
        label == prediction for label, prediction in pairs if label is not None
    )


@parametrize_queries("classify_sectors")
def test_every_contract_is_classified_by_description_only(outcome):
    texts = dict(outcome.sql(f"SELECT uid, objet FROM {sql.CONTRACTS}"))
    sectors = {
        sector for (sector,) in outcome.sql(f"SELECT sector FROM {LABELS_SUBQUERY}")
    }
    assert sorted(row[0] for row in outcome.rows) == sorted(texts)
    predictions_by_text = defaultdict(set)
    for uid, sector, confidence in outcome.rows:
        if texts[uid] is None:
            assert (sector, confidence) == (None, None)
        else:
            assert sector in sectors and 0 <= confidence <= 1
            predictions_by_text[texts[uid].lower()].add((sector, confidence))
    assert all(len(predictions) == 1 for predictions in predictions_by_text.values())


@parametrize_queries("classify_sectors", on=("sample",))
def test_predictions_match_majority_label_for_labelled_descriptions(outcome):
    labels_by_text = defaultdict(list)
    for text, sector in outcome.sql(
        f"SELECT objet, sector FROM {LABELS_SUBQUERY} WHERE len(objet) > 30"
    ):
        labels_by_text[text].append(sector)
    texts = dict(
        outcome.sql(f"SELECT uid, objet FROM {sql.first_current_rows('awards_raw')}")
    )
    predictions = {
        texts[uid]: sector
        for uid, sector, _ in outcome.rows
        if texts[uid] in labels_by_text
    }
    agreement = (
        sector in statistics.multimode(labels_by_text[text])
        for text, sector in predictions.items()
    )
    assert statistics.mean(agreement) >= 0.9


@parametrize_queries("measure_sector_classifier")
def test_precision_and_recall_are_computed_on_held_out_rows(outcome):
    held_out_query = f"SELECT label_id, sector FROM {LABELS_SUBQUERY} WHERE labeled_on >= '2026-07-01'"
    assert_same_rows([row[:2] for row in outcome.rows], outcome.sql(held_out_query))
    pairs = [row[1:3] for row in outcome.rows]
    for _, sector, predicted, precision, recall in outcome.rows:
        assert precision == pytest.approx(
            accuracy(p for p in pairs if p[1] == predicted)
        )
        assert recall == pytest.approx(accuracy(p for p in pairs if p[0] == sector))


@parametrize_queries("measure_sector_classifier", "impute_cpv_division", on=("sample",))
def test_held_out_accuracy(outcome):
    assert accuracy(row[1:3] for row in outcome.rows) >= 0.88


@parametrize_queries("impute_cpv_division")
def test_divisions_are_predicted_for_uncoded_and_recent_contracts(outcome):
    contracts = outcome.sql(
        f"""SELECT uid, {sql.cpv_prefix(2)} AS division, division IS NOT NULL AND {BEFORE_CUTOFF_FILTER}
            FROM {sql.CONTRACTS} WHERE objet IS NOT NULL"""
    )
    training_divisions = {
        division for _, division, is_training in contracts if is_training
    }
    inference_rows = [
        (uid, division) for uid, division, is_training in contracts if not is_training
    ]
    assert_same_rows([row[:2] for row in outcome.rows], inference_rows)
    assert {row[2] for row in outcome.rows} <= training_divisions


@parametrize_queries("estimate_amounts")
def test_amounts_are_estimated_for_unpriced_and_recent_contracts(outcome):
    training_filter = f"(montant IS NOT NULL AND {BEFORE_CUTOFF_FILTER})"
    inference_query = (
        f"SELECT uid, montant FROM {sql.CONTRACTS} WHERE {training_filter} IS NOT TRUE"
    )
    assert_same_rows([row[:2] for row in outcome.rows], outcome.sql(inference_query))
    assert all(1 <= estimate <= 1e9 for _, _, estimate in outcome.rows)


@parametrize_queries("estimate_amounts", on=("sample",))
def test_estimates_outperform_median_baseline(outcome):
    ((median,),) = outcome.sql(
        f"SELECT median(montant) FROM {sql.CONTRACTS} WHERE {BEFORE_CUTOFF_FILTER}"
    )
    pairs = [(amount, estimate) for _, amount, estimate in outcome.rows if amount]
    abs_log_error = sum(abs(math.log(estimate / amount)) for amount, estimate in pairs)
    assert abs_log_error <= 0.92 * sum(
        abs(math.log(median / amount)) for amount, _ in pairs
    )


@parametrize_queries("sme_win_chance")
def test_every_opportunity_has_a_win_probability(outcome):
    opportunities_query = f"SELECT uid, titulaire_categorie = 'PME' FROM {sql.CONTRACTS} WHERE {sql.IS_DUE}"
    assert_same_rows(
        [row[:2] for row in outcome.rows], outcome.sql(opportunities_query)
    )
    assert all(0 <= probability <= 1 for _, _, probability in outcome.rows)


@parametrize_queries("sme_win_chance", on=("sample",))
def test_win_probabilities_meet_auc_and_calibration_thresholds(outcome):
    positives, negatives = (
        [p for _, label, p in outcome.rows if label is target]
        for target in (True, False)
    )
    assert (
        statistics.mean((a > b) + (a == b) / 2 for a in positives for b in negatives)
        >= 0.7
    )
    assert statistics.mean(positives + negatives) == pytest.approx(
        len(positives) / len(positives + negatives), abs=0.05
    )


@parametrize_queries("description_themes")
def test_themes_count_each_contract_at_most_once(outcome):
    themes = outcome.table.to_pylist()
    assert len({theme["theme"] for theme in themes}) == len(themes)
    assert sum(theme["contracts"] for theme in themes) <= len(
        outcome.sql(f"FROM {sql.CONTRACTS}")
    )
    for theme in themes:
        assert set(theme["theme"].split()) <= word_set(
            theme["example"].lower().replace("œ", "oe")
        )
        assert max(theme["opportunities"], 5) <= theme["contracts"]


@parametrize_queries("description_themes", on=("sample",))
def test_themes_cover_most_contracts_and_are_more_granular_than_cpv_classes(outcome):
    ((num_contracts, num_classes),) = outcome.sql(
        f"SELECT count(*), count(DISTINCT {sql.cpv_prefix(4)}) FROM {sql.CONTRACTS}"
    )
    assert len(outcome.rows) > 2 * num_classes
    assert sum(outcome.table["contracts"].to_pylist()) > 0.8 * num_contracts


@parametrize_queries("language_model_enrichment")
def test_enrichment_covers_all_descriptions_and_requests_new_ones_in_current_run(
    outcome,
):
    prior_texts = {
        text for (text,) in outcome.sql(f"SELECT objet FROM {sql.PRIOR_CONTRACTS}")
    }
    texts = dict(outcome.sql(f"SELECT uid, objet FROM {sql.CONTRACTS}"))
    assert sorted(row[0] for row in outcome.rows) == sorted(texts)
    for uid, sector, status, _, request_date in outcome.rows:
        assert bool(texts[uid]) == bool(status) and (
            status == "answered" or sector is None
        )
        if status and (status != "answered" or texts[uid] not in prior_texts):
            assert request_date == date(2026, 9, 14)


@parametrize_queries("language_model_enrichment", on=("odd",))
def test_enrichment_reuses_cached_responses_and_retries_failures(outcome):
    texts = dict(outcome.sql(f"SELECT uid, objet FROM {sql.CONTRACTS}"))
    results = {
        texts[uid]: (sector, status, request_date and request_date.day)
        for uid, sector, status, _, request_date in outcome.rows
    }
    assert results["Nettoyage des locaux"] == ("proprete", "answered", 7)
    assert results["📌 Restauration de 40 m² d'ofﬁce…"] == (None, "answered", 7)
    assert results["travaux de voirie, lot 2 : trottoirs"] == ("voirie", "answered", 14)
    timed_out_last_week = "Information et formation\N{ZERO WIDTH SPACE} des agents"
    assert results[timed_out_last_week] == (None, "unknown_sector", 14)
    assert results[""] == (None, None, None)
