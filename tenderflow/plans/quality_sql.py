"""DuckDB SQL equivalents of the data quality queries."""

from tenderflow.plans import shared_sql as sql

_END_DATE = sql.add_months(
    "dateNotification", "if(dureeMois BETWEEN 0 AND 1200, dureeMois, NULL)"
)

REMAINING_MONTHS_CHECK = f"""
    SELECT *,
           CASE WHEN computed_months IS NULL AND published_months IS NULL THEN 'unknown'
                WHEN published_months IS NULL THEN 'filled'
                WHEN computed_months IS NULL THEN 'unchecked'
                WHEN abs(greatest(computed_months, 0) - greatest(published_months, 0)) <= 1
                THEN 'agrees' ELSE 'differs' END AS status
    FROM (
        SELECT uid, {_END_DATE} AS end_date,
               (end_date - DATE '2026-09-14') / 30.4375::DOUBLE AS computed_months,
               {sql.nan_to_null("dureeRestanteMois")} AS published_months
        FROM {sql.CONTRACTS}
    )
"""

VERSION_FLAG_CONFLICTS = """
    SELECT uid,
           CASE WHEN flagged_rows = 0 THEN 'no_current'
                WHEN flagged_versions > 1 THEN 'several_current'
                WHEN flagged_version < latest_version THEN 'stale_current' END AS problem,
           latest_version, flagged_version, flagged_versions
    FROM (
        SELECT uid, count(*) FILTER (donneesActuelles) AS flagged_rows,
               max(modification_id) AS latest_version,
               max(modification_id) FILTER (donneesActuelles) AS flagged_version,
               count(DISTINCT modification_id) FILTER (donneesActuelles) AS flagged_versions
        FROM awards_raw WHERE uid IS NOT NULL GROUP BY uid
    )
    WHERE problem IS NOT NULL
"""

DUPLICATE_DECLARATIONS = f"""
    SELECT uid, arg_min(uid, row_no) OVER alike AS first_uid, count(*) OVER alike AS group_size,
           montant
    FROM {sql.CONTRACTS}
    WHERE acheteur_id IS NOT NULL AND titulaire_id IS NOT NULL AND codeCPV IS NOT NULL
      AND montant IS NOT NULL AND dateNotification IS NOT NULL
    WINDOW alike AS (PARTITION BY acheteur_id, titulaire_id, codeCPV, montant, dateNotification)
    QUALIFY group_size > 1
"""

BUYER_QUALITY_SCORECARD = f"""
    SELECT acheteur_id, count(*) AS contracts,
           count(*) FILTER ({sql.is_placeholder("dateNotification")}) AS placeholder_dates,
           count(*) FILTER ({sql.nan_to_null("montant")} NOT BETWEEN 1 AND 1e9) AS out_of_range_amounts,
           count(*) FILTER ({sql.nan_to_null("dureeRestanteMois")} IS NULL) AS missing_months,
           median(
               ({sql.clean_date("datePublicationDonnees")} - {sql.clean_date("dateNotification")})
               ::DOUBLE
           ) FILTER (modification_id = 0) AS median_delay_days
    FROM {sql.first_current_rows("awards_raw")} WHERE uid IS NOT NULL GROUP BY acheteur_id
"""

AMOUNT_OUTLIERS = f"""
    SELECT *,
           CASE WHEN montant < q1 / pow(q3 / q1, 1.5) THEN 'low'
                WHEN montant > q3 * pow(q3 / q1, 1.5) THEN 'high' END AS side
    FROM (
        SELECT uid, {sql.cpv_prefix(4)} AS cpv_class, montant,
               quantile_cont(montant, 0.25) OVER (PARTITION BY cpv_class) AS q1,
               quantile_cont(montant, 0.75) OVER (PARTITION BY cpv_class) AS q3
        FROM {sql.CONTRACTS} WHERE cpv_class IS NOT NULL AND montant IS NOT NULL
    )
    WHERE side IS NOT NULL
"""
