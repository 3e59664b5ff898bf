"""Change detection between two snapshots.

Deduplication leaves both inputs partitioned by uid, so joining them needs no additional shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, count, struct, when

from tenderflow.functions.numbers import is_expiring, nan_to_null

COMPARED_COLUMNS = (
    "objet",
    "montant",
    "codeCPV",
    "dateNotification",
    "acheteur_nom",
    "acheteur_departement_nom",
    "titulaire_categorie",
)


def _join_snapshots(
    old: DataFrame, new: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Full outer join on uid, returning `old` and `new` structs that are null when unmatched."""
    values = struct(*columns)
    return old.select("uid", values.alias("old")).join(
        new.select("uid", values.alias("new")), "uid", "full"
    )


def snapshot_changes(
    old_contracts: DataFrame,
    new_contracts: DataFrame,
    columns: Sequence[str] = COMPARED_COLUMNS,
) -> DataFrame:
    """Return the contracts that were added, removed, or changed in any of `columns`."""
    old, new = col("old"), col("new")
    changed_columns = concat_ws(
        ",", *(when(~old[c].eqNullSafe(new[c]), c) for c in columns)
    )
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        _join_snapshots(
            old_contracts, new_contracts, list(dict.fromkeys([*columns, "montant"]))
        )
        .select(
            "uid",
            change_type.alias("change"),
            when(change_type == "changed", changed_columns).alias("changed_columns"),
            old["montant"].alias("old_montant"),
            new["montant"].alias("new_montant"),
        )
        .filter(~col("changed_columns").eqNullSafe(""))
    )


def opportunity_turnover(
    old_contracts: DataFrame, new_contracts: DataFrame
) -> DataFrame:
    """Count opportunities by department and status transition between two snapshots."""
    department_col = "acheteur_departement_nom"
    months_col = "dureeRestanteMois"
    old, new = col("old"), col("new")
    was_due = is_expiring(old[months_col])
    is_due = is_expiring(new[months_col])
    new_months_left = nan_to_null(new[months_col])
    transition = (
        when(is_due & was_due, "stayed")
        .when(is_due & old.isNull(), "new")
        .when(is_due, "entered")
        .when(new.isNull(), "withdrawn")
        .when(new_months_left.isNull(), "unknown")
        .when(new_months_left <= 0, "expired")
        .otherwise("extended")
    )
    return (
        _join_snapshots(old_contracts, new_contracts, [department_col, months_col])
        .filter(was_due | is_due)
        .groupBy(
            coalesce(new, old)[department_col].alias(department_col),
            transition.alias("movement"),
        )
        .agg(count("*").alias("contracts"))
    )
