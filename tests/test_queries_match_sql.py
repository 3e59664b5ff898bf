"""Check that named queries return the same columns, types and rows as their reference SQL."""

from tenderflow.plans.catalog import named_queries
from tests.support import parametrize_queries, load_reference_sql

REFERENCE_SQL = load_reference_sql()

ORDERED_QUERIES = {
    "by_contract_type",
    "expiring_by_department",
    "expiring_examples",
    "holder_category_share",
    "market_report",
    "preview_rows",
    "search_listing",
    "sector_opportunities",
    "top_buyers",
}


@parametrize_queries(*REFERENCE_SQL)
def test_query_matches_sql(outcome, request):
    name, _ = request.node.callspec.params["outcome"]
    outcome.assert_matches_sql(REFERENCE_SQL[name], ordered=name in ORDERED_QUERIES)


# Descriptions in the edge-case ("odd") dataset are randomly assigned, so no themes are expected.
@parametrize_queries(
    *sorted(set(named_queries()) - {"description_themes"}), on=("sample", "odd")
)
def test_query_result_is_not_empty(outcome):
    assert outcome.table.num_rows > 0
