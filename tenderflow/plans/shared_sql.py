"""Shared SQL fragments used to build the DuckDB equivalent of each query module."""

WHITE_SPACE = r"[\s\pZ\x0b\x1c-\x1f\x85]"
PLACEHOLDER_DATES = "('1899-12-31', '1900-01-01', '1970-01-01')"
IS_DUE = "(dureeRestanteMois > 0 AND dureeRestanteMois <= 12)"

CLEAN_COLUMNS = """
    uid, objet, montant, codeCPV, nature, "procedure", dureeMois, dureeRestanteMois, offresRecues,
    dateNotification, acheteur_nom, acheteur_categorie, acheteur_departement_code,
    acheteur_departement_nom, acheteur_region_nom, titulaire_nom, titulaire_categorie,
    titulaire_departement_nom, donneesActuelles
"""
OPPORTUNITY_COLUMNS = """
    uid, objet, montant, codeCPV, nature, dureeRestanteMois, dateNotification, acheteur_nom,
    acheteur_departement_nom, acheteur_region_nom, titulaire_categorie
"""
OLDER_LAYOUT_COLUMNS = """
    uid, objet, montant, codeCPV, nature, dureeRestanteMois, dateNotification, acheteur_nom,
    acheteur_departement_nom, titulaire_categorie, donneesActuelles
"""


def nan_to_null(number: str) -> str:
    return f"if(isnan({number}), NULL, {number})"


def parse_number(text: str) -> str:
    decimal_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    number = f"try_cast(trim({text}) AS DOUBLE)"
    return f"if(regexp_full_match({text}, '{decimal_pattern}') AND isfinite({number}), {number}, NULL)"


def null_if_implausible(amount: str) -> str:
    return f"if({amount} BETWEEN 1 AND 1e9, {amount}, NULL)"


def is_placeholder(value: str) -> str:
    return f"(left({value}::VARCHAR, 10) IN {PLACEHOLDER_DATES})"


def parse_strict_date(value: str) -> str:
    date_text = f"left({value}::VARCHAR, 10)"
    is_well_formed = rf"regexp_full_match({date_text}, '\d\d\d\d-\d\d-\d\d') AND {date_text} NOT LIKE '0000%'"
    return f"if({is_well_formed}, try_cast({date_text} AS DATE), NULL)"


def clean_date(value: str) -> str:
    return f"if({is_placeholder(value)}, NULL, {parse_strict_date(value)})"


def spaced(text: str) -> str:
    return f"trim(regexp_replace({text}, '{WHITE_SPACE}+', ' ', 'g'), ' ')"


def trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def clean_description(text: str) -> str:
    return spaced(f"regexp_replace({text}, '<[^>]+>', ' ', 'g')")


def folded(text: str) -> str:
    """Normalize accents and common French compatibility characters, as DuckDB lacks NFKD."""
    normalized_text = rf"regexp_replace({text}, '[\x{{a0}}\x{{202f}}]', ' ', 'g')"
    return f"strip_accents(replace(replace(replace({normalized_text}, 'ﬁ', 'fi'), '²', '2'), '…', '...'))"


def tokenize(text: str) -> str:
    return f"regexp_extract_all(lower({folded(text)}), '[a-z]{{3,}}')"


def cpv_prefix(num_digits: int) -> str:
    return f"nullif(regexp_extract(codeCPV, '^[0-9]{{{num_digits}}}'), '')"


def add_months(start: str, months: str) -> str:
    return f"({start} + to_months(floor({months})::INT))::DATE"


def first_current_rows(table: str) -> str:
    return f"""(
        SELECT * FROM {table} WHERE donneesActuelles
        QUALIFY row_number() OVER (PARTITION BY uid ORDER BY row_no) = 1
    )"""


def normalize_contract_types(relation: str) -> str:
    return f"""(
        SELECT * EXCLUDE (type_key) REPLACE (
            CASE type_key
                WHEN 'marche' THEN 'Marché'
                WHEN 'accord-cadre' THEN 'Accord-cadre'
                WHEN 'accord cadre' THEN 'Accord-cadre'
                WHEN 'marche subsequent' THEN 'Marché subséquent'
                WHEN 'marche de partenariat' THEN 'Marché de partenariat'
                WHEN 'marche de defense ou de securite' THEN 'Marché de défense ou de sécurité'
                WHEN 'concession de service public' THEN 'Concession de service public'
                ELSE upper(left(type_key, 1)) || lower(substr(type_key, 2))
            END AS nature
        )
        FROM (
            SELECT *, coalesce({folded(f"lower({trim_whitespace('nature')})")}, '') AS type_key FROM {relation}
        )
    )"""


def cleaned(table: str) -> str:
    """Build a subquery with one cleaned row per uid (including null), keeping all columns."""
    return f"""(
        SELECT * REPLACE (
            {clean_description("objet")} AS objet,
            {null_if_implausible("montant")} AS montant,
            {clean_date("dateNotification")} AS dateNotification
        )
        FROM {normalize_contract_types(first_current_rows(table))}
    )"""


CLEAN = cleaned("awards_raw")
CONTRACTS = f"(SELECT * FROM {CLEAN} WHERE uid IS NOT NULL)"
PRIOR_CONTRACTS = f"(SELECT * FROM {cleaned('awards_prior')} WHERE uid IS NOT NULL)"
OPPORTUNITIES = f"(SELECT {OPPORTUNITY_COLUMNS} FROM {CLEAN} WHERE {IS_DUE})"
CURRENT_ROWS = "(SELECT * FROM awards_raw WHERE donneesActuelles AND uid IS NOT NULL)"
CONTRACT_HOLDERS = f"(SELECT DISTINCT uid, titulaire_id FROM {CURRENT_ROWS} WHERE titulaire_id IS NOT NULL)"

MESSAGES = f"""(
    SELECT * REPLACE (
        {clean_description("objet")} AS objet,
        {null_if_implausible(parse_number("montant"))} AS montant,
        {parse_number("dureeRestanteMois")} AS dureeRestanteMois,
        {clean_date("dateNotification")} AS dateNotification
    )
    FROM awards_feed WHERE uid IS NOT NULL
)"""


def merge_messages(contracts: str, messages: str) -> str:
    """Build a subquery with the latest version per uid across contracts and current messages."""
    return f"""(
        SELECT *, count(row_no) OVER (PARTITION BY uid) > 0 AS in_snapshot
        FROM (
            SELECT * FROM {contracts}
            UNION ALL BY NAME SELECT * FROM {messages} WHERE donneesActuelles
        )
        QUALIFY row_number() OVER (
            PARTITION BY uid ORDER BY modification_id DESC NULLS LAST, message_id NULLS FIRST
        ) = 1
    )"""


MERGED_CONTRACTS = merge_messages(CONTRACTS, MESSAGES)

SEARCHES = f"""(
    SELECT *, try(regexp_matches('', pattern)) IS NOT NULL AS valid
    FROM (SELECT *, coalesce({trim_whitespace("keyword")}, '') AS pattern FROM saved_searches)
)"""

# Predicates matching opportunity `o` to search `s`. Only the second also checks the keyword.
SEARCH_FILTER_PREDICATE = """
    (coalesce(len(s.departments), 0) = 0
     OR list_contains(s.departments, o.acheteur_departement_nom))
    AND (s.max_months IS NULL OR o.dureeRestanteMois <= s.max_months)
    AND (s.min_amount IS NULL OR isnan(s.min_amount) OR s.min_amount <= 0
         OR o.montant >= s.min_amount)
"""
SEARCH_MATCH_PREDICATE = f"""
    s.valid AND {SEARCH_FILTER_PREDICATE}
    AND (s.pattern = '' OR try(regexp_matches(o.objet, '(?i)' || s.pattern)))
"""

# Messages eligible to trigger an alert, joined to the searches they match.
MATCHING_MESSAGES = f"""
    SELECT search_id, uid, message_id
    FROM (SELECT * FROM {MESSAGES} WHERE donneesActuelles AND {IS_DUE}) o
    JOIN {SEARCHES} s ON {SEARCH_MATCH_PREDICATE}
"""


def contracts_as_of(as_of_dates: str) -> str:
    """Build a subquery with each uid's latest published version and months left as of each date."""
    duration = "if(dureeMois BETWEEN 0 AND 1200, dureeMois, NULL)"
    return f"""(
        SELECT *, {add_months(clean_date("dateNotification"), duration)} AS end_date,
               (end_date - as_of) / 30.4375::DOUBLE AS months_left
        FROM awards_raw JOIN (SELECT unnest({as_of_dates})::DATE AS as_of)
          ON coalesce({clean_date("datePublicationDonnees")}, DATE '2026-09-14') <= as_of
        WHERE uid IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY as_of, uid ORDER BY modification_id DESC NULLS LAST, row_no
        ) = 1
    )"""
