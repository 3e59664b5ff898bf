"""DuckDB SQL equivalents of the streaming queries' final output over the full feed."""

from tenderflow.plans import shared_sql as sql


def _history_entry(table: str, snapshot_date: str, is_published: str) -> str:
    return f"""
        SELECT DATE '{snapshot_date}' AS snapshot_day, (SELECT count(*) FROM {table}) AS lignes_brutes,
               count(*) AS marches_propres, count(*) FILTER ({sql.IS_DUE}) AS opportunites_12_mois,
               {is_published} AS is_published
        FROM {sql.first_current_rows(table)}
    """


STREAM_NIGHTLY_REFRESH = f"""
    {_history_entry("awards_prior", "2026-09-07", "false")}
    UNION ALL {_history_entry("awards_raw", "2026-09-14", "true")}
"""

STREAM_CONTRACT_UPSERTS = f"""
    SELECT uid, message_id, modification_id, objet, montant, dureeRestanteMois, dateNotification,
           acheteur_nom, titulaire_nom
    FROM {sql.MESSAGES} WHERE donneesActuelles
    QUALIFY row_number() OVER (
        PARTITION BY uid ORDER BY modification_id DESC NULLS LAST, message_id
    ) = 1
"""

STREAM_DEPARTMENT_OPPORTUNITIES = f"""
    SELECT acheteur_departement_nom, count(*) AS opportunities,
           coalesce(sum(montant), 0) AS total_amount
    FROM {sql.MERGED_CONTRACTS} WHERE {sql.IS_DUE} AND acheteur_departement_nom IS NOT NULL
    GROUP BY ALL
"""

STREAM_DAILY_AUDIT = f"""
    SELECT published_at::DATE AS publication_day,
           count(*) AS deliveries,
           count(DISTINCT message_id) AS messages,
           count(DISTINCT message_id)
               FILTER (delivered_at > published_at + INTERVAL 24 HOUR) AS late,
           count(DISTINCT message_id) FILTER (donneesActuelles IS NOT TRUE) AS not_current,
           count(DISTINCT message_id)
               FILTER ({sql.is_placeholder("dateNotification")}) AS placeholder_dates,
           count(DISTINCT message_id)
               FILTER (montant IS NOT NULL AND amount IS NULL) AS unreadable_amounts,
           count(DISTINCT message_id) FILTER (amount NOT BETWEEN 1 AND 1e9) AS out_of_range_amounts
    FROM (SELECT *, {sql.parse_number("montant")} AS amount FROM awards_feed)
    GROUP BY ALL
"""

STREAM_AMENDMENT_CHANGES = f"""
    WITH versions AS (
        SELECT uid, modification_id, montant, {sql.nan_to_null("dureeMois")} AS duration
        FROM {sql.MESSAGES} WHERE modification_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY uid, modification_id ORDER BY message_id) = 1
    )
    SELECT uid, modification_id, lag(modification_id) OVER earlier AS previous_version,
           lag(montant) OVER earlier AS old_amount, montant AS new_amount,
           lag(duration) OVER earlier AS old_months, duration AS new_months
    FROM versions
    WINDOW earlier AS (PARTITION BY uid ORDER BY modification_id)
    QUALIFY previous_version IS NOT NULL
        AND (old_amount IS DISTINCT FROM new_amount OR old_months IS DISTINCT FROM new_months)
"""
