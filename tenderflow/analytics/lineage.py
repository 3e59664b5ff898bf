"""Contract lineage: renewal chains and call-offs under framework agreements."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    desc,
    last,
    least,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from tenderflow.functions.codes import cpv_code, cpv_division
from tenderflow.functions.dates import end_date
from tenderflow.functions.numbers import nan_to_null
from tenderflow.operators.expiry import expiring_within
from tenderflow.operators.graphs import find_roots
from tenderflow.operators.joins import lookup_join
from tenderflow.operators.quantiles import exact_quantiles
from tenderflow.sources.scratch import materialize

# A predecessor must last at least a year, and its successor must be awarded within half a year of
# its end date. The predecessor is therefore always awarded first, so renewals cannot form a cycle.
MIN_RENEWABLE_MONTHS = 12
MAX_GAP_DAYS = 180

# Contracts with the same buyer and category are assumed to cover the same requirement.
_RENEWAL_KEY = ["acheteur_id", "category"]


def _nearest_expiring_contracts(awards: DataFrame) -> DataFrame:
    """For each renewal key and award `day`, return the contract ending nearest to it as `previous`.

    Award and expiry events are pre-aggregated to one row per key and calendar day. The window size
    then depends on the number of days rather than contracts, and no candidate pairs are generated.
    """
    expiry_date = end_date(col("day"), col("dureeMois"), MIN_RENEWABLE_MONTHS)
    expiry_record = struct(
        expiry_date.alias("ends_on"), "uid", "titulaire_id", "montant"
    )
    events = awards.select(
        *_RENEWAL_KEY,
        expiry_record.alias("ending"),
        posexplode(array("day", expiry_date)).alias("is_end", "day")
    )
    daily_events = (
        events.dropna(subset=["day"])
        .groupBy(*_RENEWAL_KEY, "day")
        .agg(
            F.min(when(col("is_end") == 1, col("ending"))).alias("ending"),
            bool_or(col("is_end") == 0).alias("has_award"),
        )
    )
    previous_expiry, next_expiry = (
        last("ending", ignorenulls=True).over(
            Window.partitionBy(*_RENEWAL_KEY).orderBy(sort_order)
        )
        for sort_order in (asc("day"), desc("day"))
    )
    days_since = datediff("day", "before.ends_on")
    days_until = datediff("after.ends_on", "day")
    nearest_expiry = when(days_until < days_since, col("after")).otherwise(
        coalesce("before", "after")
    )
    return (
        daily_events.withColumns({"before": previous_expiry, "after": next_expiry})
        .filter(col("has_award") & (least(days_since, days_until) <= MAX_GAP_DAYS))
        .select(*_RENEWAL_KEY, "day", nearest_expiry.alias("previous"))
    )


def renewal_predecessors(contracts: DataFrame) -> DataFrame:
    """Link each contract to its most likely predecessor and compare holder and amount.

    The predecessor has the same buyer and category, and the end date nearest to this contract's
    award date. Ties are broken by earliest end date, then smallest uid.
    """
    valid_contracts = contracts.withColumns(
        {"category": cpv_code(col("codeCPV")), "day": col("dateNotification")}
    ).dropna(subset=[*_RENEWAL_KEY, "day"])
    detail_cols = ["uid", "titulaire_id", "montant", "dureeMois"]
    awards = materialize(
        valid_contracts.select(*_RENEWAL_KEY, "day", *detail_cols), "awards"
    )
    previous = col("previous")
    return lookup_join(
        awards,
        _nearest_expiring_contracts(awards),
        [*_RENEWAL_KEY, "day"],
        spread_by=["uid"],
    ).select(
        "uid",
        previous["uid"].alias("previous_uid"),
        datediff("day", previous["ends_on"]).alias("gap_days"),
        (col("titulaire_id") == previous["titulaire_id"]).alias("same_holder"),
        (col("montant") / previous["montant"]).alias("amount_ratio"),
    )


def renewal_chains(contracts: DataFrame) -> DataFrame:
    """Trace each opportunity back to the first contract in its renewal chain.

    `holder_streak` counts the most recent consecutive renewals won by the same holder.
    """
    edges = renewal_predecessors(contracts).select("uid", "previous_uid", "same_holder")
    chains = find_roots(edges.toDF("node", "parent", "marked")).withColumnRenamed(
        "node", "uid"
    )
    return (
        expiring_within(contracts)
        .join(chains, "uid", "left")
        .select(
            "uid",
            coalesce("root", "uid").alias("first_uid"),
            zeroifnull("depth").cast("int").alias("renewals"),
            zeroifnull("streak").cast("int").alias("holder_streak"),
        )
    )


def renewal_outcomes(contracts: DataFrame) -> DataFrame:
    """Compute the renewal count, holder turnover rate and median amount ratio per CPV division.

    Divisions where incumbents often lose are better prospects for new bidders.
    """
    divisions = contracts.select("uid", cpv_division(col("codeCPV")).alias("division"))
    renewals = materialize(
        renewal_predecessors(contracts).join(divisions, "uid"), "renewals"
    )
    turnover = renewals.groupBy("division").agg(
        count("*").alias("renewals"),
        avg((~col("same_holder")).cast("int")).alias("new_holder_share"),
    )
    ratios = exact_quantiles(
        renewals, ["division"], "amount_ratio", {"median_amount_ratio": 0.5}
    )
    return turnover.join(ratios.select("division", "median_amount_ratio"), "division")


def framework_roots(contracts: DataFrame) -> DataFrame:
    """Resolve each call-off to its root framework, whose expiry is the actual bidding opportunity.

    A contract that references itself or an unknown framework is its own root. A contract whose
    parent chain contains a cycle has no root and is flagged as `cyclic`.
    """
    months_left = nan_to_null(col("dureeRestanteMois")).alias("root_months_left")
    nodes = materialize(
        contracts.select(
            col("uid").alias("node"), col("idAccordCadre").alias("parent"), months_left
        ),
        "frameworks",
    )
    call_offs = nodes.select("node", "parent").filter(col("parent").isNotNull())
    valid_parents = nodes.select(col("node").alias("parent"))
    edges = lookup_join(
        call_offs.filter("parent <> node"),
        valid_parents,
        ["parent"],
        ["node"],
        "left_semi",
    )
    node_roots = find_roots(edges.withColumn("marked", lit(False)))

    has_parent = col("cyclic").isNotNull()
    resolved = call_offs.join(node_roots, "node", "left").select(
        col("node").alias("uid"),
        when(has_parent, col("root")).otherwise(col("node")).alias("root_uid"),
        when(has_parent, col("depth")).otherwise(0).cast("int").alias("depth"),
        coalesce("cyclic", lit(False)).alias("cyclic"),
    )
    expiry_lookup = nodes.select(col("node").alias("root_uid"), "root_months_left")
    return lookup_join(
        resolved, expiry_lookup, ["root_uid"], spread_by=["uid"], how="left"
    ).select("uid", "root_uid", "depth", "root_months_left", "cyclic")
