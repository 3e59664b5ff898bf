"""DuckDB reference SQL for the cleaning queries."""

from tenderflow.plans import shared_sql as sql

CURRENT_VERSIONS = "SELECT * FROM awards_raw WHERE donneesActuelles"

DEDUP_FIRST = f"SELECT * FROM {sql.first_current_rows('awards_raw')}"

SELECT_PRESENT = f"SELECT {sql.OLDER_LAYOUT_COLUMNS} FROM awards_prior"

ROW_DISPOSITIONS = """
    SELECT row_no, uid,
           CASE WHEN row_no = kept_row_no THEN 'kept' WHEN donneesActuelles THEN 'duplicate'
                WHEN NOT donneesActuelles THEN 'old_version' ELSE 'unknown_status'
           END AS disposition,
           kept_row_no
    FROM (
        SELECT *, min(if(donneesActuelles, row_no, NULL)) OVER (PARTITION BY uid) AS kept_row_no
        FROM awards_raw
    )
"""

REPAIR_DATES = f"""
    SELECT row_no, repaired AS dateNotification,
           CASE WHEN written IS NULL THEN 'missing'
                WHEN {sql.is_placeholder("written")} THEN 'placeholder'
                WHEN repaired IS NULL THEN 'invalid' ELSE 'valid' END AS status
    FROM (
        SELECT row_no, dateNotification AS written, {sql.clean_date("dateNotification")} AS repaired
        FROM awards_raw
    )
"""

REPAIR_AMOUNTS = f"""
    SELECT DISTINCT message_id, parsed, {sql.null_if_implausible("parsed")} AS montant,
           CASE WHEN written IS NULL THEN 'missing' WHEN parsed IS NULL THEN 'unreadable'
                WHEN parsed BETWEEN 1 AND 1e9 THEN 'valid' ELSE 'out_of_range' END AS status
    FROM (
        SELECT message_id, montant AS written, {sql.parse_number("montant")} AS parsed FROM awards_feed
    )
"""

CLEAN_DESCRIPTIONS = f"""
    SELECT row_no, {sql.spaced("objet")} AS spaced, {sql.clean_description("objet")} AS cleaned
    FROM awards_raw
"""

CLEAN_BASIC = f"""
    SELECT * REPLACE (
        {sql.spaced("objet")} AS objet,
        {sql.null_if_implausible("montant")} AS montant,
        {sql.clean_date("dateNotification")} AS dateNotification
    )
    FROM (SELECT {sql.CLEAN_COLUMNS} FROM ({DEDUP_FIRST}))
"""

CLEAN_SNAPSHOT = CLEAN_BASIC

CLEAN_CONTRACTS = f"SELECT {sql.CLEAN_COLUMNS} FROM {sql.CLEAN}"

SINK_PARQUET = CLEAN_CONTRACTS

SINK_CSV = CLEAN_CONTRACTS

CLEANING_AUDIT = f"""
    SELECT unnest(range(1, 9))::INT AS step,
           unnest(['rows_in', 'not_current', 'duplicates', 'columns_kept', 'placeholder_dates',
                   'out_of_range_amounts', 'rows_out', 'percent_kept']) AS metric,
           unnest([total, total - flagged, flagged - kept, 19, placeholders, implausible, kept,
                   round_even(100 * kept / nullif(total, 0), 0)])::BIGINT AS value
    FROM (
        SELECT (SELECT count(*) FROM awards_raw) AS total,
               (SELECT count(*) FROM ({CURRENT_VERSIONS})) AS flagged,
               count(*) AS kept,
               count(*) FILTER ({sql.is_placeholder("dateNotification")}) AS placeholders,
               count(*) FILTER ({sql.nan_to_null("montant")} NOT BETWEEN 1 AND 1e9) AS implausible
        FROM ({DEDUP_FIRST})
    )
"""

SINK_AUDIT_REPORT = CLEANING_AUDIT

_CSV_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",\r\n]*),'

INGEST_CSV_EDITION = f"""
    WITH split AS (
        SELECT row_no,
               regexp_full_match(csv_text || ',', '(?:{_CSV_FIELD_PATTERN}){{11}}') AS well_formed,
               list_transform(
                   regexp_extract_all(csv_text || ',', '{_CSV_FIELD_PATTERN}', 1),
                   lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
               ) AS fields
        FROM awards_csv
    ), judged AS (
        SELECT *, coalesce(
            well_formed AND coalesce(lower(fields[2]), 'true') IN ('true', 'false'), false
        ) AS accepted
        FROM split
    )
    SELECT row_no, accepted, f[1] AS uid, lower(f[2]) = 'true' AS donneesActuelles, f[3] AS objet,
           {sql.parse_number("f[4]")} AS montant, f[5] AS codeCPV, f[6] AS nature,
           {sql.parse_number("f[7]")} AS dureeRestanteMois, f[8] AS dateNotification,
           f[9] AS acheteur_nom, f[10] AS acheteur_departement_nom, f[11] AS titulaire_categorie
    FROM (SELECT row_no, accepted, if(accepted, fields, NULL) AS f FROM judged)
"""
