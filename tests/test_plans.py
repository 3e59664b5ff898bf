"""Tests for physical plan properties that affect query scalability."""

import re
from datetime import date

import pytest

from tenderflow.analytics.timeline import contracts_as_of
from tenderflow.operators.expiry import opportunities
from tenderflow.plans import tables
from tenderflow.plans.catalog import named_queries
from tests.support import physical_plan, parametrize_queries, count_scanned_rows


@pytest.fixture
def query(spark, data_root):
    return lambda name: named_queries()[name](spark, str(data_root / "sf0.001"))


def scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+)#", re.search(r"FileScan parquet \[(.*?)\]", plan).group(1))
    )


def test_cleaning_applies_partial_group_limit_before_single_shuffle(query):
    plan = physical_plan(query("clean_contracts"))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    assert "EqualTo(donneesActuelles,true)" in plan
    assert "EvalPython" not in plan


def test_top_n_report_prunes_columns_and_avoids_global_sort(query):
    plan = physical_plan(query("top_buyers"))
    assert scanned_columns(plan) == {
        "row_no",
        "uid",
        "donneesActuelles",
        "montant",
        "acheteur_nom",
    }
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_expiry_filter_is_pushed_down_to_parquet_scan(query):
    plan = physical_plan(opportunities(query("sink_parquet")))
    assert "GreaterThan(dureeRestanteMois,0.0)" in plan


def test_snapshot_diff_reuses_deduplication_partitioning(query, no_broadcast):
    assert physical_plan(query("snapshot_changes")).count("Exchange") == 2


def test_each_search_joins_serving_table_once(query, no_broadcast):
    plan = physical_plan(query("rebase_and_serve"))
    # Each of the three searches scans the expiring rows and the versions on both sides of the join.
    assert plan.count("FileScan") == 3 * 4


@pytest.mark.parametrize(("years", "shuffles"), [(1, 1), (8, 2)])
def test_versions_are_exploded_by_date_after_shuffles(
    spark, data_root, years, shuffles
):
    raw_df = tables.load_raw_snapshot(spark, str(data_root / "sf0.001"))
    as_of_dates = [date(2018 + offset, 1, 1) for offset in range(years)]
    plan = physical_plan(contracts_as_of(raw_df, tables.SNAPSHOT_DAY, as_of_dates))
    assert plan.count("Exchange") == shuffles
    assert plan.rindex("Generate explode") < plan.index("Exchange")
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_unique_declarations_are_excluded_from_group_join(query, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    result_df = query("duplicate_declarations")
    duplicate_count = len(result_df.collect())
    assert count_scanned_rows(result_df) == 2 * duplicate_count > 0


@pytest.mark.parametrize(
    "name",
    ["market_totals", "by_contract_type", "price_benchmarks", "saved_search_kpis"],
)
def test_exact_quantiles_deduplicate_the_snapshot_only_once(query, name):
    result_df = query(name)
    result_df.collect()
    final_plan, _, _ = physical_plan(result_df).partition("== Initial Plan ==")
    assert len(re.findall(r"WindowGroupLimit.*Final", final_plan)) == 1
    assert "percentile" not in final_plan


def find_scalability_issues(plan: str) -> list[str]:
    """Return plan operators that do not scale, including partitioned rankings with no group limit."""
    cross_join_pattern = "CartesianProduct|NestedLoopJoin"
    python_udf_pattern = "BatchEvalPython"
    unbounded_agg_pattern = r"partial_(?:percentile|median|mode|collect_set)\("
    rankings = re.findall(r"Window \[row_number.* AS \w+#\d+\], \[.*\], \[", plan)
    rankings_without_limit = rankings[
        len(re.findall("WindowGroupLimit.*Final", plan)) :
    ]
    return (
        re.findall(
            f"{cross_join_pattern}|{python_udf_pattern}|{unbounded_agg_pattern}", plan
        )
        + rankings_without_limit
    )


def test_detects_cross_join_and_ranking_without_group_limit(spark):
    df = spark.range(5)
    assert find_scalability_issues(physical_plan(df.crossJoin(df)))
    ranked_df = df.selectExpr(
        "row_number() OVER (PARTITION BY id ORDER BY id) AS place"
    )
    assert find_scalability_issues(physical_plan(ranked_df))


@parametrize_queries(*named_queries(), on=("odd",))
def test_final_query_plans_have_no_scalability_issues(outcome):
    assert find_scalability_issues(outcome.plan) == []


@parametrize_queries("nightly_refresh", on=("odd",))
def test_write_plans_have_no_scalability_issues(outcome, written_plans):
    assert any("WindowGroupLimit" in plan for _, plan in written_plans)
    assert [
        (path, issues)
        for path, plan in written_plans
        if (issues := find_scalability_issues(plan))
    ] == []
