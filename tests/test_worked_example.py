"""Tests with hand-computed results for twelve synthetic rows with deliberate data quality issues."""

from datetime import date, datetime, timedelta, timezone

import pytest

from tenderflow.operators import market, profiling, search
from tenderflow.operators.auditing import cleaning_audit
from tenderflow.operators.cleaning import clean_basic, clean_full
from tenderflow.operators.expiry import (
    opportunities,
    opportunities_in_snapshot,
    run_summary,
)
from tenderflow.operators.search import SearchFilters
from tenderflow.sources.scratch import materialize
from tests.support import assert_same_rows, column, rows, make_sized_dataframe

RAW_SCHEMA = """
    row_no bigint, uid string, donneesActuelles boolean, objet string, montant string,
    codeCPV string, nature string, dureeRestanteMois double, dateNotification string,
    acheteur_nom string, acheteur_departement_nom string, titulaire_categorie string
"""
TOWN = ("Ville X", "Rhône")
REGION = ("Région Y", "Ain")
HOSPITAL = ("Hôpital Z", "Ain")
IDENTITIES = [
    ("A", False, "ancien", "900"),
    ("A", True, "  NETTOYAGE   des locaux ", "1000"),
    ("A", True, "cotitulaire", "0"),
    ("B", None, "statut inconnu", "700"),
    ("C", True, "Lot 1<br />ÉCOLE", "1"),
    ("D", True, "a < 5 et b > 3 &amp; c", "1000000000"),
    ("E", True, None, "0.5"),
    ("F", True, "Formation\xa0\tagents", "1e11"),
    ("G", True, "nettoyage vitres", "abc"),
    (None, True, "sans uid 1", "-5"),
    (None, True, "sans uid 2", "50"),
    ("H", True, "Voirie", "NaN"),
]
DETAILS = [
    ("90910000", "MARCHE", 6.0, "2024-01-10", *TOWN, "GE"),
    ("90910000", "MARCHE", 6.0, "2024-01-10 08:30:00", *TOWN, "PME"),
    ("90910000", "MARCHE", 6.0, "1899-12-31", *TOWN, "GE"),
    ("72000000", "MARCHE", 4.0, "2024-05-01", *TOWN, "PME"),
    ("45233120", " accord cadre ", 12.0, "1899-12-31", *TOWN, "PME"),
    ("03000000", "MARCHÉ SUBSÉQUENT", 12.5, "1900-01-01", *REGION, "GE"),
    ("90919200-4", None, 0.5, "1970-01-01", None, None, None),
    ("80500000", "DÉLÉGATION DE SERVICE", 0.0, "2024-02-30", *HOSPITAL, "ETI"),
    (None, "Accord-Cadre", 2.5, None, *REGION, "PME"),
    ("72000000", "marché", None, "2025-06-30", *HOSPITAL, None),
    ("72000000", "marché", 3.0, "2026-01-01", *HOSPITAL, "PME"),
    ("45233120", "Marché", -1.0, "2023-03-01", *TOWN, "GE"),
]


@pytest.fixture(scope="module")
def raw(spark):
    records = [
        (n, *a, *b) for n, (a, b) in enumerate(zip(IDENTITIES, DETAILS), start=1)
    ]
    return make_sized_dataframe(spark, records[::-1], RAW_SCHEMA)


@pytest.fixture(scope="module")
def clean(raw):
    return materialize(clean_full(raw), "example")


@pytest.fixture(scope="module")
def due(clean):
    return opportunities(clean)


def answer(df) -> list[tuple]:
    return rows(df.drop("position"))


def test_full_cleaning(clean):
    assert_same_rows(
        clean.select("uid", "objet", "montant", "nature", "dateNotification"),
        [
            ("A", "NETTOYAGE des locaux", 1000.0, "Marché", date(2024, 1, 10)),
            ("C", "Lot 1 ÉCOLE", 1.0, "Accord-cadre", None),
            ("D", "a 3 &amp; c", 1e9, "Marché subséquent", None),
            ("E", None, None, "", None),
            ("F", "Formation agents", None, "Delegation de service", None),
            ("G", "nettoyage vitres", None, "Accord-cadre", None),
            (None, "sans uid 1", None, "Marché", date(2025, 6, 30)),
            ("H", "Voirie", None, "Marché", date(2023, 3, 1)),
        ],
    )


def test_basic_cleaning_preserves_html_tags_and_raw_contract_types(raw):
    cleaned_df = clean_basic(raw).filter("uid = 'C'")
    assert rows(cleaned_df, "objet", "nature") == [
        ("Lot 1<br />ÉCOLE", " accord cadre ")
    ]


def test_audit(raw):
    assert [value for _, _, value in rows(cleaning_audit(raw))] == [
        12,
        2,
        2,
        11,
        3,
        3,
        8,
        67,
    ]


def test_profile(raw):
    assert rows(profiling.profile_key_cardinality(raw)) == [(12, 8)]
    assert rows(profiling.profile_nonpositive(raw)) == [(2,)]
    flag_counts_df = profiling.profile_value_counts(raw, ["donneesActuelles"])
    assert rows(flag_counts_df, "raw_value", "row_count") == [
        ("true", 10),
        ("false", 1),
        (None, 1),
    ]


def test_expiry_profile_treats_all_rows_as_current_without_flag_column(raw):
    assert set(column(profiling.profile_expiring(raw), "expiring_rows")) == {6}
    unflagged_profile_df = profiling.profile_expiring(raw.drop("donneesActuelles"), n=2)
    assert rows(unflagged_profile_df, "row_no", "expiring_rows") == [(1, 8), (2, 8)]


def test_sample_depends_on_seed_but_not_on_partitioning(raw):
    sample = rows(profiling.sample_texts(raw, n=4))
    assert rows(profiling.sample_texts(raw.repartition(5), n=4)) == sample
    assert rows(profiling.sample_texts(raw, n=4, seed=2)) != sample


def test_expiry_filter_is_applied_after_deduplication(raw, due):
    assert column(due, "uid") == ["A", "C", "E", "G"]
    assert_same_rows(opportunities_in_snapshot(raw), due)


def test_run_summary_timestamp_is_utc(raw, clean, due):
    now = datetime(2026, 9, 14, 6, 30, tzinfo=timezone(timedelta(hours=2)))
    summary_df = run_summary(raw, clean, due, now)
    assert rows(summary_df) == [("2026-09-14 04:30 UTC", 12, 8, 4, "2025-06-30")]


def test_market_aggregations(clean):
    assert answer(market.market_totals(clean)) == [(8, 1.0, 1000)]
    assert answer(market.top_buyers(clean)) == [
        ("Région Y", 2, 1000),
        ("Ville X", 3, 0),
        ("Hôpital Z", 2, None),
    ]
    assert answer(market.by_contract_type(clean)) == [
        ("Marché", 3, 1000),
        ("Accord-cadre", 2, 1),
        ("", 1, None),
        ("Delegation de service", 1, None),
        ("Marché subséquent", 1, 1e9),
    ]
    expected_shares = [("PME", 3, 50.0), ("GE", 2, 33.3), ("ETI", 1, 16.7)]
    assert answer(market.holder_category_share(clean)) == expected_shares
    assert answer(market.expiring_totals(clean)) == [(4, 0.0)]
    assert answer(market.expiring_by_department(clean)) == [("Rhône", 2), ("Ain", 1)]


def test_sector_matches_by_cpv_code_or_literal_keyword(clean):
    assert rows(market.sector_opportunities(clean), "mois_restants") == [
        (1,),
        (3,),
        (6,),
    ]
    schools_df = market.sector_opportunities(clean, "École", None)
    assert column(schools_df, "objet_court") == ["Lot 1 ÉCOLE"]
    assert market.sector_opportunities(clean, "nett.yage", None).isEmpty()


@pytest.mark.parametrize(
    ("filters", "found"),
    [
        (SearchFilters(), "ACEG"),
        (SearchFilters(keyword=" \t", min_amount=-5), "ACEG"),
        (SearchFilters(keyword=" école "), "C"),
        (SearchFilters(keyword="ecole"), ""),
        (SearchFilters(keyword="^net.*x$"), "A"),
        (SearchFilters(departments=["Ain"]), "G"),
        (SearchFilters(max_months=3), "EG"),
        (SearchFilters(min_amount=1), "AC"),
        (SearchFilters("nettoyage", ["Rhône", "Ain"], 6, 1000), "A"),
    ],
)
def test_search_filters(due, filters, found):
    assert column(search.search(due, filters), "uid") == list(found)


def test_search_kpis(due):
    assert rows(search.search_kpis(due)) == [(4, 1001, 500.5)]
    assert rows(search.search_kpis(search.filter_departments(due, ["Ain"]))) == [
        (1, 0, None)
    ]


def test_department_values_and_search_breakdown(due):
    assert rows(search.department_values(due)) == [("Ain", 1), ("Rhône", 2)]
    assert answer(search.search_breakdown(due)) == [("Ain", 1), ("Rhône", 2)]
    assert search.search_breakdown(due, ["Ain"]).isEmpty()
