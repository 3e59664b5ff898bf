"""DuckDB reference SQL for the profiling queries."""

from tenderflow.plans.shared_sql import IS_DUE, nan_to_null, parse_strict_date


def _column_stats(table: str) -> str:
    col_expr = "COLUMNS(*)"
    is_nan = f"typeof({col_expr}) = 'DOUBLE' AND {col_expr}::VARCHAR IN ('nan', '-nan')"
    value_or_null = f"if({is_nan}, NULL, {col_expr})"
    return f"""(
        SELECT column_name, position, data_type, total_rows,
               total_rows - filled AS missing_rows, distinct_values,
               100 * (total_rows - filled) / nullif(total_rows, 0) AS missing_pct
        FROM (
            SELECT column_name, (row_number() OVER ())::INT AS position,
                   CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                        ELSE lower(column_type) END AS data_type,
                   (SELECT count(*) FROM {table}) AS total_rows
            FROM (DESCRIBE {table})
        )
        JOIN (
            UNPIVOT (SELECT count({value_or_null}) FROM {table})
            ON * INTO NAME column_name VALUE filled
        ) USING (column_name)
        JOIN (
            UNPIVOT (SELECT count(DISTINCT {value_or_null}) FROM {table})
            ON * INTO NAME column_name VALUE distinct_values
        ) USING (column_name)
    )"""


_RAW_COLUMN_STATS = _column_stats("awards_raw")

SCAN_SNAPSHOT = "SELECT * FROM awards_raw"

PROFILE_SHAPE = f"""
    SELECT column_name, position, data_type, total_rows, (count(*) OVER ())::INT AS total_columns
    FROM {_RAW_COLUMN_STATS}
"""

PROFILE_COLUMNS = f"""
    SELECT * EXCLUDE (missing_pct), 10 * missing_rows > 7 * total_rows AS too_empty
    FROM {_RAW_COLUMN_STATS}
"""

PROFILE_NULL_RATES = f"""
    SELECT column_name, round_even(missing_pct * 10, 0) / 10 AS missing_pct FROM {_RAW_COLUMN_STATS}
"""

PROFILE_FRESHNESS = f"""
    SELECT min(datePublicationDonnees) AS published_min,
           max(datePublicationDonnees) AS published_max,
           min({parse_strict_date("dateNotification")}) AS notified_min,
           max({parse_strict_date("dateNotification")}) AS notified_max
    FROM awards_raw
"""

PROFILE_KEY_CARDINALITY = """
    SELECT count(*) AS total_rows, count(DISTINCT uid) AS distinct_keys FROM awards_raw
"""

PROFILE_VALUE_COUNTS = """
    SELECT column_name, raw_value, count(*) AS row_count
    FROM (
        SELECT donneesActuelles::VARCHAR AS donneesActuelles, nature, "procedure",
               acheteur_categorie, titulaire_categorie
        FROM awards_raw
    ) UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
"""

PROFILE_DISTRIBUTION = f"""
    SELECT count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, max(x) AS max,
           quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.9) AS p90, quantile_cont(x, 0.99) AS p99
    FROM (SELECT {nan_to_null("montant")} AS x FROM awards_raw)
"""

PROFILE_NONPOSITIVE = (
    "SELECT count(*) AS nonpositive FROM awards_raw WHERE montant <= 0"
)

EXPLORE_SNAPSHOT = f"""
    WITH counts AS (
        SELECT count(*) AS "rows",
               (SELECT count(*) FROM (DESCRIBE awards_raw)) AS "columns",
               count(DISTINCT uid) AS distinct_uid,
               count(*) FILTER (donneesActuelles) AS flag_true,
               count(*) FILTER (NOT donneesActuelles) AS flag_false,
               count(*) FILTER (donneesActuelles IS NULL) AS flag_null,
               count(*) FILTER (donneesActuelles AND {IS_DUE}) AS expiring_rows,
               count(*) FILTER (montant <= 0) AS amount_nonpositive
        FROM awards_raw
    )
    SELECT measure, number_value::DOUBLE AS number_value, NULL::DATE AS date_value
    FROM counts UNPIVOT (number_value FOR measure IN (COLUMNS(*)))
    UNION ALL
    SELECT 'missing_pct:' || column_name, missing_pct, NULL FROM ({PROFILE_NULL_RATES})
    UNION ALL
    SELECT 'amount_' || measure, figure, NULL
    FROM ({PROFILE_DISTRIBUTION}) UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
    UNION ALL
    SELECT measure, NULL, figure
    FROM ({PROFILE_FRESHNESS}) UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
"""

PREVIEW_ROWS = "SELECT * FROM awards_raw ORDER BY row_no LIMIT 3"

EXPIRING_EXAMPLES = f"""
    SELECT row_no, uid, objet, acheteur_nom, montant, dureeMois, dureeRestanteMois,
           count(*) OVER () AS expiring_rows
    FROM awards_raw WHERE donneesActuelles AND {IS_DUE}
    ORDER BY row_no LIMIT 10
"""

SNAPSHOT_DRIFT = f"""
    SELECT column_name,
           CASE WHEN a.data_type IS NULL THEN 'added' WHEN b.data_type IS NULL THEN 'removed'
                WHEN a.data_type = b.data_type THEN 'same' ELSE 'retyped' END AS status,
           a.data_type AS old_type, b.data_type AS new_type,
           a.missing_pct AS old_missing_pct, b.missing_pct AS new_missing_pct
    FROM {_column_stats("awards_prior")} a FULL JOIN {_RAW_COLUMN_STATS} b USING (column_name)
"""
