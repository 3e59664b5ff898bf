"""Tests for analytics on small synthetic contract datasets with hand-computed expected results."""

from datetime import date

import pytest

from tenderflow.analytics.briefs import opportunity_briefs
from tenderflow.analytics.deadlines import overlooked_opportunities
from tenderflow.analytics.lineage import renewal_outcomes, renewal_predecessors
from tenderflow.analytics.rivals import opportunity_competitors
from tenderflow.analytics.spending import yearly_running_spend
from tenderflow.analytics.timeline import expiry_signal_backtest
from tenderflow.analytics.versions import amendment_drift, duplicate_declarations
from tenderflow.jobs.deadlines import opportunities_as_of
from tenderflow.operators.cleaning import identified_contracts
from tests.made_up import make_award, make_dataframe
from tests.support import assert_same_rows, rows

TODAY = date(2026, 9, 14)
DEFAULT_CONTRACT_FIELDS = {
    "acheteur_id": "town",
    "acheteur_nom": "Town",
    "acheteur_departement_nom": "Ain",
    "acheteur_region_nom": "Est",
    "codeCPV": "90910000",
}


def make_contract(
    uid: str, day: str | None = None, months: float | None = None, **overrides
) -> dict:
    return make_award(
        uid,
        dateNotification=day,
        dureeMois=months,
        **(DEFAULT_CONTRACT_FIELDS | overrides),
    )


@pytest.fixture
def contracts(spark):
    return lambda *records: identified_contracts(make_dataframe(spark, list(records)))


def test_overlooked_opportunities_include_all_unlisted_expiring_contracts(contracts):
    published_months_left = {
        "ended": -3.0,
        "zero": 0.0,
        "missing": None,
        "far": 12.5,
        "listed": 0.5,
    }
    ending_soon = [
        make_contract(
            uid,
            "2025-09-30",
            12.0,
            dureeRestanteMois=months_left,
            montant=5.0,
            objet="Vitres",
        )
        for uid, months_left in published_months_left.items()
    ]
    ends_today = make_contract("over", "2025-09-14", 12.0)
    overlooked_df = overlooked_opportunities(contracts(*ending_soon, ends_today), TODAY)
    expected = [
        (uid, date(2026, 9, 30), "Vitres", 5.0, "Town")
        for uid in list(published_months_left)[:-1]
    ]
    assert_same_rows(
        overlooked_df.select("uid", "end_date", "objet", "montant", "acheteur_nom"),
        expected,
    )


def test_briefs_report_ratio_to_median_and_buyer_shares(contracts):
    history = [
        make_contract(
            f"past {n}",
            montant=100.0 * n,
            titulaire_categorie=size,
            offresRecues=1 + n % 3,
        )
        for n, size in enumerate(["PME"] * 3 + ["GE"] * 9, start=1)
    ]
    expiring = make_contract("due", montant=1400.0, dureeRestanteMois=2.0)
    briefs_df = opportunity_briefs(
        contracts(*history, expiring, make_award("unknown", dureeRestanteMois=1.0))
    )
    expected = [
        ("due", 2, 1400, 700, 2, "town", 0.25, 1 / 3),
        ("unknown", 1, *[None] * 6),
    ]
    assert_same_rows(briefs_df.orderBy("uid"), expected, ordered=True)


def test_renewals_match_nearest_end_date_and_aggregate_outcomes(contracts):
    contracts_df = contracts(
        make_contract("first", "2020-01-10", 12.0, titulaire_id="A", montant=100.0),
        make_contract("ends later", "2020-03-01", 12.0, titulaire_id="C", montant=1.0),
        make_contract("too short", "2020-07-20", 6.0, acheteur_id="village"),
        make_contract("second", "2021-01-20", 24.0, titulaire_id="A", montant=150.0),
        make_contract("third", "2023-01-15", 12.0, titulaire_id="B", montant=75.0),
        make_contract("too late", "2024-07-14", 12.0),
        make_contract("other buyer", "2021-01-20", 12.0, acheteur_id="village"),
    )
    expected_links = [
        ("second", "first", 10, True, 1.5),
        ("third", "second", -5, False, 0.5),
    ]
    assert_same_rows(renewal_predecessors(contracts_df), expected_links)
    assert rows(renewal_outcomes(contracts_df)) == [("90", 2, 0.5, 1.0)]


def test_amendment_drift_compares_initial_award_to_current_version(spark):
    superseded = {"donneesActuelles": False}
    current = {"modification_id": 2}
    records = [
        make_award("A", montant=100.0, dureeMois=12.0, titulaire_id="x", **superseded),
        make_award(
            "A", montant=999.0, modification_id=1, titulaire_id="y", **superseded
        ),
        make_award("A", montant=125.0, dureeMois=18.0, titulaire_id="y", **current),
        make_award("A", montant=7.0, titulaire_id="x", **current),
        make_award("never amended", montant=5.0),
        make_award("no initial award", **current),
    ]
    assert rows(amendment_drift(make_dataframe(spark, records))) == [
        ("A", 2, 100.0, 125.0, 1.25, 6.0, 2, 1)
    ]


def test_extension_applies_only_from_publication_date(spark, tmp_path, caplog):
    records = [
        make_contract("A", "2023-01-31", 13.0, datePublicationDonnees=date(2023, 2, 1)),
        make_contract(
            "A",
            "2023-01-31",
            48.0,
            datePublicationDonnees=date(2024, 1, 1),
            modification_id=1,
        ),
    ]
    snapshot_path = str(tmp_path / "snapshot")
    make_dataframe(spark, records).drop("dureeRestanteMois").write.parquet(
        snapshot_path
    )

    def get_opportunities(day: date) -> list[tuple]:
        return rows(
            opportunities_as_of(spark, snapshot_path, TODAY, day),
            "modification_id",
            "end_date",
        )

    assert get_opportunities(date(2023, 12, 31)) == [(0, date(2024, 2, 29))]
    assert get_opportunities(date(2024, 1, 1)) == []
    assert get_opportunities(TODAY) == [(1, date(2027, 1, 31))]
    assert "no column dureeRestanteMois" in caplog.text


def test_contract_is_not_its_own_successor(spark):
    publication_fields = {"datePublicationDonnees": date(2019, 12, 1)}
    records = [
        make_contract("due", "2019-03-01", 12.0, **publication_fields),
        make_contract("announced early", "2020-02-20", 24.0, **publication_fields),
        make_contract("too late", "2021-07-02", 12.0),
    ]
    result_df = expiry_signal_backtest(
        make_dataframe(spark, records), TODAY, [date(2020, 1, 1)]
    )
    expected = [("90", True, 1, 1, 1.0, -10.0), ("90", False, 1, 0, 0.0, None)]
    assert_same_rows(result_df.drop("as_of"), expected)


def test_backtest_uses_version_effective_on_each_as_of_date(spark, no_broadcast):
    def make_version(
        uid: str | None, version: int | None, year: int, months: float, **overrides
    ) -> dict:
        publication_fields = {
            "modification_id": version,
            "datePublicationDonnees": date(year, 1, 1),
        }
        return make_contract(
            uid, "2019-07-01", months, **publication_fields, **overrides
        )

    agriculture_cpv = {"codeCPV": "03000000-1"}
    records = [
        *[make_version("amended", None, 2020, 60.0, **agriculture_cpv)] * 2,
        make_version("amended", 2, 2022, 36.0, **agriculture_cpv),
        make_version("amended", 1, 2023, 120.0, **agriculture_cpv),
        make_version("loses its buyer", 0, 2021, 60.0, acheteur_id=None),
        make_version("loses its buyer", 0, 2020, 60.0),
        make_version("cut code", 0, 2020, 60.0, codeCPV="909"),
        make_version(None, 0, 2020, 60.0),
        make_contract("successor", "2022-06-21", **agriculture_cpv),
    ]
    as_of_dates = [date(year, 1, 1) for year in (2023, 2020, 2021, 2022, 2020)]
    assert_same_rows(
        expiry_signal_backtest(make_dataframe(spark, records), TODAY, as_of_dates),
        [
            (date(2020, 1, 1), "90", False, 1, 0, 0.0, None),
            (date(2020, 1, 1), "03", False, 1, 0, 0.0, None),
            (date(2021, 1, 1), "03", False, 1, 1, 1.0, -741.0),
            (date(2022, 1, 1), "03", True, 1, 1, 1.0, -10.0),
        ],
    )
    assert rows(expiry_signal_backtest(make_dataframe(spark, records), TODAY, [])) == []


def test_detects_small_and_large_duplicate_groups_and_ignores_null_keys(
    contracts, no_broadcast
):
    def make_declaration(
        uid: str | None, amount: float, supplier_id: str | None = "A"
    ) -> dict:
        return make_contract(
            uid, "2024-01-05", montant=amount, titulaire_id=supplier_id
        )

    records = [
        make_declaration("z", 10.0),
        make_declaration("a", 10.0),
        make_declaration("a", 20.0),
        make_declaration(None, 10.0),
    ]
    records += [make_declaration("twice", 20.0)] * 2
    records += [make_declaration(f"no holder {n}", 30.0, None) for n in range(2)]
    records += [make_declaration(f"no amount {n}", float("nan")) for n in range(2)]
    records += [make_declaration(f"crowd {n}", 40.0) for n in range(100)]
    records += [make_declaration(f"lone {n}", 100.0 + n) for n in range(300)]
    expected = [("z", "z", 2, 10.0), ("a", "z", 2, 10.0)]
    expected += [(f"crowd {n}", "crowd 0", 100, 40.0) for n in range(100)]
    assert_same_rows(duplicate_declarations(contracts(*records)), expected)


def test_competitors_rank_by_buyer_wins_before_local_wins(spark):
    records = [
        make_contract("due", dureeRestanteMois=3.0, titulaire_id="A"),
        make_contract("old", titulaire_id="B"),
    ]
    records += [
        make_contract("old", titulaire_id="A"),
        make_contract("roads", titulaire_id="D", codeCPV="45230000"),
    ]
    records += [
        make_contract(f"near {n}", titulaire_id="C", acheteur_id="village")
        for n in range(3)
    ]
    firms_df = make_dataframe(
        spark, [{"siret": "B", "firm_name": "Beta", "size_class": "PME"}], "firms"
    )
    assert sorted(
        rows(
            opportunity_competitors(make_dataframe(spark, records), firms_df).drop(
                "uid"
            )
        )
    ) == [
        (1, "A", None, None, 2, 2, True),
        (2, "B", "Beta", "PME", 1, 1, False),
        (3, "C", None, None, 0, 3, False),
    ]


def test_yearly_spend_prorates_amount_over_contract_term(contracts):
    multi_year = make_contract(
        "long", "2025-11-30", 15.9, montant=1500.0, titulaire_categorie="PME"
    )
    spend_df = yearly_running_spend(
        contracts(multi_year, make_contract("short", "2026-12-01", 1.0, montant=7.0))
    )
    expected = [
        (2025, 1, 200.0, 200.0),
        (2026, 2, 1207.0, 1200.0),
        (2027, 1, 100.0, 100.0),
    ]
    assert_same_rows(
        spend_df.select("spend_year", "contracts", "spend", "sme_spend"), expected
    )
