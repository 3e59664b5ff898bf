"""DuckDB SQL equivalents of the publishing queries."""

from tenderflow.plans import shared_sql as sql

EXPIRING_WITHIN = f"SELECT {sql.CLEAN_COLUMNS} FROM {sql.CLEAN} WHERE {sql.IS_DUE}"

OPPORTUNITIES = f"SELECT * FROM {sql.OPPORTUNITIES}"

RUN_SUMMARY = f"""
    SELECT '2026-09-14 04:30 UTC' AS date_maj,
           (SELECT count(*) FROM awards_raw) AS lignes_brutes,
           count(*) AS marches_propres,
           count(*) FILTER ({sql.IS_DUE}) AS opportunites_12_mois,
           max(dateNotification)::VARCHAR AS date_marche_plus_recent
    FROM {sql.CLEAN}
"""

NIGHTLY_REFRESH = RUN_SUMMARY

REFRESH_OLDER_LAYOUT = (
    f"SELECT {sql.OLDER_LAYOUT_COLUMNS} FROM {sql.cleaned('awards_prior')}"
)

CONTRACTS_VIEW = f"SELECT {sql.CLEAN_COLUMNS} FROM {sql.CLEAN}"

LOAD_OPPORTUNITIES = f"""
    WITH served AS (
        SELECT count(*) AS opportunities, coalesce(sum(montant), 0) AS total_amount
        FROM {sql.OPPORTUNITIES}
    )
    SELECT 'refreshed' AS folder_state, *, '2026-09-14 04:30 UTC' AS date_maj FROM served
    UNION ALL SELECT 'clean_only', *, NULL FROM served
    UNION ALL SELECT 'empty', 0, 0, NULL
"""

MERGE_FEED = f"""
    SELECT uid,
           CASE WHEN message_id IS NULL THEN 'kept' WHEN in_snapshot THEN 'updated'
                ELSE 'inserted' END AS outcome,
           message_id, modification_id, montant,
           {sql.nan_to_null("dureeRestanteMois")} AS dureeRestanteMois, dateNotification, titulaire_nom
    FROM {sql.MERGED_CONTRACTS}
"""


def _most_frequent_names(name_col: str, key_col: str) -> str:
    return f"""(
        SELECT {key_col}, {name_col} FROM {sql.CURRENT_ROWS} WHERE {name_col} IS NOT NULL
        GROUP BY {key_col}, {name_col}
        QUALIFY row_number() OVER (PARTITION BY {key_col} ORDER BY count(*) DESC, {name_col}) = 1
    )"""


NORMALIZED_TABLES = f"""
    SELECT c.uid, h.titulaire_id, hn.titulaire_nom, c.acheteur_id, bn.acheteur_nom, c.montant
    FROM {sql.CONTRACTS} c
    LEFT JOIN {sql.CONTRACT_HOLDERS} h ON h.uid = c.uid
    LEFT JOIN {_most_frequent_names("titulaire_nom", "titulaire_id")} hn ON hn.titulaire_id = h.titulaire_id
    LEFT JOIN {_most_frequent_names("acheteur_nom", "acheteur_id")} bn ON bn.acheteur_id = c.acheteur_id
"""

_ALL_MESSAGES = sql.normalize_contract_types(sql.MESSAGES)
_EARLY_MESSAGES = f"(SELECT * FROM {_ALL_MESSAGES} WHERE delivered_at < '2026-09-29')"
_SERVED_IN_STAGE = {
    1: sql.merge_messages(sql.PRIOR_CONTRACTS, _EARLY_MESSAGES),
    2: sql.merge_messages(sql.CONTRACTS, _EARLY_MESSAGES),
    3: sql.merge_messages(sql.CONTRACTS, _ALL_MESSAGES),
}

REBASE_AND_SERVE = "UNION ALL".join(f"""
    SELECT {stage} AS stage, uid, message_id, objet, montant, codeCPV, nature, dureeRestanteMois,
           dateNotification, acheteur_nom, acheteur_departement_nom
    FROM {subquery} WHERE {sql.IS_DUE}
    """ for stage, subquery in _SERVED_IN_STAGE.items())
