"""DuckDB SQL equivalents of the search queries."""

from tenderflow.plans import shared_sql as sql

_KEYWORD_PREDICATE = (
    "regexp_matches(objet, '(?i)nettoyage|informatique|ÉCOLE|^travaux')"
)
_DEPARTMENTS_PREDICATE = """
    acheteur_departement_nom IN ('Aubrelle', 'Brévanne', 'Cérigne', 'Dorvèze', 'Élorne')
"""
_HORIZON_PREDICATE = "dureeRestanteMois <= 9"
_MIN_AMOUNT_PREDICATE = "montant >= 10000"
_CLEANING_OPPORTUNITIES = (
    f"SELECT * FROM {sql.OPPORTUNITIES} WHERE objet ILIKE '%nettoyage%'"
)
_MATCHES = f"""(
    SELECT s.search_id, o.* FROM {sql.OPPORTUNITIES} o JOIN {sql.SEARCHES} s ON {sql.SEARCH_MATCH_PREDICATE}
)"""

FILTER_KEYWORD = f"SELECT * FROM {sql.OPPORTUNITIES} WHERE {_KEYWORD_PREDICATE}"

FILTER_DEPARTMENTS = f"SELECT * FROM {sql.OPPORTUNITIES} WHERE {_DEPARTMENTS_PREDICATE}"

FILTER_HORIZON = f"SELECT * FROM {sql.OPPORTUNITIES} WHERE {_HORIZON_PREDICATE}"

FILTER_MIN_AMOUNT = f"SELECT * FROM {sql.OPPORTUNITIES} WHERE {_MIN_AMOUNT_PREDICATE}"

OPPORTUNITY_SEARCH = f"{FILTER_KEYWORD} AND {_DEPARTMENTS_PREDICATE} AND {_HORIZON_PREDICATE} AND {_MIN_AMOUNT_PREDICATE}"

DEPARTMENT_VALUES = f"""
    SELECT DISTINCT acheteur_departement_nom,
           (dense_rank() OVER (ORDER BY acheteur_departement_nom))::INT AS position
    FROM {sql.OPPORTUNITIES} WHERE acheteur_departement_nom IS NOT NULL
"""

SEARCH_KPIS = f"""
    SELECT count(*) AS matches, coalesce(sum(montant), 0) AS total_amount,
           median(montant) AS median_amount
    FROM ({_CLEANING_OPPORTUNITIES})
"""

SEARCH_BREAKDOWN = f"""
    SELECT *, (row_number() OVER (ORDER BY matches, acheteur_departement_nom))::INT AS position
    FROM (
        SELECT acheteur_departement_nom, count(*) AS matches
        FROM {sql.OPPORTUNITIES}
        WHERE dureeRestanteMois <= 6 AND montant >= 50000 AND acheteur_departement_nom IS NOT NULL
        GROUP BY ALL ORDER BY matches DESC, acheteur_departement_nom LIMIT 15
    )
"""

SEARCH_LISTING = f"""
    SELECT dureeRestanteMois AS "Mois restants", objet AS "Objet du marché",
           acheteur_nom AS "Acheteur", acheteur_departement_nom AS "Département",
           montant AS "Montant (€)", nature AS "Nature"
    FROM ({_CLEANING_OPPORTUNITIES}) ORDER BY dureeRestanteMois, uid NULLS LAST
"""

SEARCH_EXPORT = _CLEANING_OPPORTUNITIES

SAVED_SEARCH_KPIS = f"""
    SELECT s.search_id, s.valid, count(m.search_id) AS matches,
           coalesce(sum(montant), 0) AS total_amount, median(montant) AS median_amount
    FROM {sql.SEARCHES} s LEFT JOIN {_MATCHES} m ON m.search_id = s.search_id
    GROUP BY ALL
"""

SAVED_SEARCH_EXPORTS = (
    f"SELECT search_id, uid, dureeRestanteMois, montant FROM {_MATCHES}"
)

WEEKLY_ALERTS = f"""
    SELECT search_id, m.uid, if(p.uid IS NULL, 'new_contract', 'now_expiring') AS reason,
           objet, dureeRestanteMois, montant
    FROM {_MATCHES} m
    LEFT JOIN (SELECT uid, {sql.IS_DUE} AS was_due FROM {sql.PRIOR_CONTRACTS}) p ON p.uid = m.uid
    WHERE m.uid IS NOT NULL AND was_due IS NOT TRUE
"""

RANKED_SEARCH = f"""
    WITH due AS MATERIALIZED (
        SELECT *, coalesce({sql.tokenize("objet")}, []) AS words, count(*) OVER () AS total,
               len(words) / avg(len(words)) OVER () AS relative_length
        FROM {sql.CONTRACTS} WHERE {sql.IS_DUE}
    ), terms AS (
        SELECT search_id, unnest(list_distinct({sql.tokenize("keyword")})) AS term
        FROM saved_searches
    ), hits AS (
        SELECT uid, term, count(*) AS f, count(*) OVER (PARTITION BY term) AS n
        FROM (SELECT uid, unnest(words) AS word FROM due) JOIN (SELECT DISTINCT term FROM terms)
          ON levenshtein(word, term) <= (len(term) >= 6)::INT
        GROUP BY uid, term
    ), scores AS (
        SELECT search_id, uid, dureeRestanteMois,
               sum(ln(1 + (total - n + 0.5) / (n + 0.5))
                   * 2.2 * f / (f + 0.3 + 0.9 * relative_length)) AS score
        FROM hits JOIN due o USING (uid) JOIN terms USING (term)
        JOIN saved_searches s USING (search_id)
        WHERE {sql.SEARCH_FILTER_PREDICATE}
        GROUP BY ALL
    )
    SELECT search_id,
           row_number() OVER (
               PARTITION BY search_id ORDER BY round(score, 6) DESC, dureeRestanteMois, uid
           )::INT AS position,
           uid, score, dureeRestanteMois
    FROM scores QUALIFY position <= 15
"""
