"""DuckDB reference SQL for the market queries."""

from tenderflow.plans.shared_sql import CLEAN, OPPORTUNITIES


def _aggregate_by_label(relation: str, label_expr: str) -> str:
    """Build a subquery for the contract count, total amount and median amount per label."""
    return f"""(
        SELECT {label_expr} AS label, count(*) AS n, sum(montant) AS euros, median(montant) AS middle
        FROM {relation} GROUP BY ALL
    )"""


def _rank_rows(from_clause: str, order_by: str, limit: int | None = None) -> str:
    return f"""(
        SELECT *, row_number() OVER (ORDER BY {order_by}) AS position {from_clause}
        ORDER BY position LIMIT {limit or "ALL"}
    )"""


_CONTRACT_STATS = _aggregate_by_label(CLEAN, "NULL::VARCHAR")
_OPPORTUNITY_STATS = _aggregate_by_label(OPPORTUNITIES, "NULL::VARCHAR")
_BUYERS = _rank_rows(
    f"FROM {_aggregate_by_label(CLEAN, 'acheteur_nom')} WHERE label IS NOT NULL",
    "round(euros / 1e6) DESC NULLS LAST, label",
    limit=15,
)
_TYPES = _rank_rows(f"FROM {_aggregate_by_label(CLEAN, 'nature')}", "n DESC, label")
_SIZES = _rank_rows(
    f"""FROM (
        SELECT *, round(100 * n / sum(n) OVER (), 1) AS share
        FROM {_aggregate_by_label(CLEAN, "titulaire_categorie")} WHERE label IS NOT NULL
    )""",
    "n DESC, label",
)
_CLEANING = _rank_rows(
    f"""FROM {OPPORTUNITIES}
        WHERE starts_with(codeCPV, '9091') OR contains(lower(objet), 'nettoyage')""",
    "dureeRestanteMois, uid NULLS LAST",
    limit=15,
)
_DEPARTMENTS = _rank_rows(
    f"FROM {_aggregate_by_label(OPPORTUNITIES, 'acheteur_departement_nom')} WHERE label IS NOT NULL",
    "n DESC, label",
    limit=15,
)

MARKET_TOTALS = f"""
    SELECT n AS nb_marches, round(euros / 1e9, 1) AS total_milliards_eur,
           round(middle) AS montant_median_eur
    FROM {_CONTRACT_STATS}
"""

TOP_BUYERS = f"""
    SELECT label AS acheteur_nom, n AS nb_marches, round(euros / 1e6) AS total_millions_eur
    FROM {_BUYERS} ORDER BY position
"""

BY_CONTRACT_TYPE = f"""
    SELECT label AS nature, n AS nb_marches, round(middle) AS montant_median_eur
    FROM {_TYPES} ORDER BY position
"""

HOLDER_CATEGORY_SHARE = f"""
    SELECT label AS titulaire_categorie, n AS nb_marches, share AS pourcentage
    FROM {_SIZES} ORDER BY position
"""

EXPIRING_TOTALS = f"""
    SELECT n AS nb_marches_a_venir, round(euros / 1e9, 1) AS enjeu_milliards_eur FROM {_OPPORTUNITY_STATS}
"""

SECTOR_OPPORTUNITIES = f"""
    SELECT dateNotification, round(dureeRestanteMois) AS mois_restants, acheteur_nom,
           round(montant) AS montant_eur, left(objet, 70) AS objet_court
    FROM {_CLEANING} ORDER BY position
"""

EXPIRING_BY_DEPARTMENT = f"""
    SELECT label AS departement, n AS nb_marches_a_venir FROM {_DEPARTMENTS} ORDER BY position
"""

MARKET_REPORT = f"""
    SELECT section, position::INT AS position, label, contracts, figure
    FROM (
        SELECT 1 AS section, 1 AS position, label, n AS contracts, round(euros / 1e9, 1) AS figure
        FROM {_CONTRACT_STATS}
        UNION ALL SELECT 2, position, label, n, round(euros / 1e6) FROM {_BUYERS}
        UNION ALL SELECT 3, position, label, n, round(middle) FROM {_TYPES}
        UNION ALL SELECT 4, position, label, n, share FROM {_SIZES}
        UNION ALL SELECT 5, 1, label, n, round(euros / 1e9, 1) FROM {_OPPORTUNITY_STATS}
        UNION ALL SELECT 6, position, left(objet, 70), NULL, round(montant) FROM {_CLEANING}
        UNION ALL SELECT 7, position, label, n, NULL FROM {_DEPARTMENTS}
    )
    ORDER BY section, position
"""
