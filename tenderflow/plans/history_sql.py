"""DuckDB reference SQL for the history queries."""

from tenderflow.plans import shared_sql as sql

_COMPARED_COLUMNS = """
    objet montant codeCPV dateNotification acheteur_nom acheteur_departement_nom titulaire_categorie
"""
_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(a.{c} IS DISTINCT FROM b.{c}, '{c}', NULL)" for c in _COMPARED_COLUMNS.split()
)

SNAPSHOT_CHANGES = f"""
    SELECT uid,
           CASE WHEN a.row_no IS NULL THEN 'added' WHEN b.row_no IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           if(change = 'changed', concat_ws(',', {_CHANGED_COLUMN_EXPRS}), NULL) AS changed_columns,
           a.montant AS old_montant, b.montant AS new_montant
    FROM {sql.PRIOR_CONTRACTS} a FULL JOIN {sql.CONTRACTS} b USING (uid)
    WHERE changed_columns IS DISTINCT FROM ''
"""

OPPORTUNITY_TURNOVER = f"""
    SELECT department AS acheteur_departement_nom, movement, count(*) AS contracts
    FROM (
        SELECT if(b.row_no IS NULL, a.acheteur_departement_nom, b.acheteur_departement_nom)
                   AS department,
               CASE WHEN a.due AND b.due THEN 'stayed'
                    WHEN b.due THEN if(a.row_no IS NULL, 'new', 'entered')
                    WHEN b.row_no IS NULL THEN 'withdrawn'
                    WHEN b.dureeRestanteMois <= 0 THEN 'expired'
                    WHEN {sql.nan_to_null("b.dureeRestanteMois")} > 12 THEN 'extended'
                    ELSE 'unknown' END AS movement
        FROM (SELECT *, {sql.IS_DUE} AS due FROM {sql.PRIOR_CONTRACTS}) a
        FULL JOIN (SELECT *, {sql.IS_DUE} AS due FROM {sql.CONTRACTS}) b USING (uid)
        WHERE a.due OR b.due
    )
    GROUP BY ALL
"""

VERSION_HISTORY = f"""
    SELECT uid, modification_id, valid_from, lead(valid_from) OVER later AS valid_to,
           lead(modification_id) OVER later IS NULL AS is_latest, montant, holders
    FROM (
        SELECT uid, modification_id,
               first({sql.clean_date("datePublicationDonnees")} ORDER BY row_no) AS valid_from,
               first({sql.null_if_implausible("montant")} ORDER BY row_no) AS montant,
               count(DISTINCT titulaire_id) AS holders
        FROM awards_raw WHERE uid IS NOT NULL AND modification_id IS NOT NULL GROUP BY ALL
    )
    WINDOW later AS (PARTITION BY uid ORDER BY modification_id)
"""

AMENDMENT_DRIFT = f"""
    WITH initial_rows AS (SELECT * FROM awards_raw WHERE modification_id = 0),
    initial AS (
        SELECT uid, {sql.null_if_implausible("montant")} AS montant, dureeMois FROM initial_rows
        QUALIFY row_number() OVER (PARTITION BY uid ORDER BY row_no) = 1
    ),
    holdings AS {sql.CONTRACT_HOLDERS},
    newcomers AS (SELECT * FROM holdings EXCEPT SELECT uid, titulaire_id FROM initial_rows)
    SELECT c.uid, modification_id, i.montant AS initial_amount, c.montant AS current_amount,
           c.montant / i.montant AS amount_ratio,
           {sql.nan_to_null("c.dureeMois")} - {sql.nan_to_null("i.dureeMois")} AS added_months,
           (SELECT count(*) FROM holdings h WHERE h.uid = c.uid) AS holders,
           (SELECT count(*) FROM newcomers n WHERE n.uid = c.uid) AS new_holders
    FROM {sql.CONTRACTS} c JOIN initial i ON i.uid = c.uid WHERE modification_id > 0
"""
