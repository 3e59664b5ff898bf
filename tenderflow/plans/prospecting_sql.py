"""DuckDB SQL equivalents of the prospecting queries that produce exact results."""

from tenderflow.plans import shared_sql as sql
from tenderflow.plans.quality_sql import REMAINING_MONTHS_CHECK

_ACTIVITY_CPV_PROBABILITIES = f"""(
    SELECT upper(replace(naf_code, '.', '')) AS activity, cpv_code, max(probability) AS probability
    FROM naf_cpv WHERE {sql.nan_to_null("probability")} > 0 GROUP BY ALL
)"""
_FIRMS = "(SELECT *, upper(replace(naf_code, '.', '')) AS activity FROM firms)"

SECTOR_WATCHLISTS = f"""
    SELECT sector, acheteur_departement_nom,
           (row_number() OVER (
               PARTITION BY sector, acheteur_departement_nom ORDER BY dureeRestanteMois, uid
           ))::INT AS position,
           uid, dureeRestanteMois, montant,
           CASE WHEN by_word AND by_code THEN 'both' WHEN by_word THEN 'keyword' ELSE 'code'
           END AS matched_by
    FROM (
        SELECT *, contains(lower(objet), sector) AS by_word,
               sector = 'nettoyage' AND starts_with(codeCPV, '9091') AS by_code
        FROM (
            SELECT *, unnest(['nettoyage', 'informatique', 'formation', 'restauration']) AS sector
            FROM {sql.CONTRACTS} WHERE {sql.IS_DUE} AND acheteur_departement_nom IS NOT NULL
        )
    )
    WHERE by_word OR by_code
    QUALIFY position <= 15
"""

SECTOR_KEYWORDS = f"""
    WITH coded AS (
        SELECT {sql.cpv_prefix(2)} AS division, objet, count(*) OVER (PARTITION BY division) AS size
        FROM {sql.CONTRACTS} WHERE division IS NOT NULL
    ), counted AS (
        SELECT division, size, word, count(*) AS hits,
               (sum(count(*)) OVER (PARTITION BY word))::BIGINT AS word_contracts
        FROM (SELECT *, unnest(list_distinct({sql.tokenize("objet")})) AS word FROM coded)
        GROUP BY division, size, word
    ), scored AS (
        SELECT *, 2 * hits / (word_contracts + size) AS score FROM counted
    )
    SELECT division,
           (row_number() OVER (PARTITION BY division ORDER BY score DESC, word))::INT AS position,
           word, hits, word_contracts, score
    FROM scored QUALIFY position <= 10
"""

SECTOR_TOP_BUYERS = f"""
    SELECT cpv_class,
           (row_number() OVER (
               PARTITION BY cpv_class ORDER BY contracts DESC, acheteur_id
           ))::INT AS position,
           * EXCLUDE (cpv_class)
    FROM (
        SELECT {sql.cpv_prefix(4)} AS cpv_class, acheteur_id, count(*) AS contracts,
               sum(montant) AS total_amount, count(*) FILTER ({sql.IS_DUE}) AS opportunities,
               min(dureeRestanteMois) FILTER ({sql.IS_DUE}) AS soonest_months
        FROM {sql.CONTRACTS} WHERE cpv_class IS NOT NULL AND acheteur_id IS NOT NULL
        GROUP BY ALL
    )
    QUALIFY position <= 15
"""

MONTHLY_AWARD_TREND = f"""
    WITH months AS (
        SELECT {sql.cpv_prefix(2)} AS division,
               date_trunc('month', dateNotification)::DATE AS award_month,
               count(*) AS contracts, coalesce(sum(montant), 0) AS total_amount
        FROM {sql.CONTRACTS} WHERE division IS NOT NULL AND dateNotification IS NOT NULL
        GROUP BY ALL
    ), compared AS (
        SELECT m.*, e.contracts AS earlier, date_diff('month', e.award_month, m.award_month) AS age
        FROM months m JOIN months e USING (division)
    )
    SELECT division, award_month, contracts, total_amount,
           sum(if(age BETWEEN 0 AND 11, earlier, 0))::BIGINT AS rolling_year,
           sum(if(age = 12, earlier, 0))::BIGINT AS year_before
    FROM compared GROUP BY ALL
"""

EXPIRY_CALENDAR = f"""
    WITH due AS (
        SELECT acheteur_region_nom, acheteur_departement_nom, montant,
               ceil(dureeRestanteMois) AS due_in, unnest(range(1, 13))::INT AS month_ahead
        FROM {sql.OPPORTUNITIES}
    ), levels AS (
        SELECT 'department' AS level, * FROM due
        UNION ALL SELECT 'region', * REPLACE (NULL AS acheteur_departement_nom) FROM due
        UNION ALL SELECT 'country', NULL, NULL, montant, due_in, month_ahead FROM due
    )
    SELECT level, acheteur_region_nom, acheteur_departement_nom, month_ahead,
           count(*) FILTER (due_in = month_ahead) AS opportunities,
           coalesce(sum(montant) FILTER (due_in = month_ahead), 0) AS total_amount,
           count(*) FILTER (due_in <= month_ahead) AS cumulative
    FROM levels GROUP BY ALL
"""

PRICE_BENCHMARKS = f"""
    SELECT {sql.cpv_prefix(4)} AS cpv_class, acheteur_region_nom, count(*) AS contracts,
           quantile_cont(montant, 0.25) AS p25, quantile_cont(montant, 0.5) AS p50,
           quantile_cont(montant, 0.75) AS p75,
           median(montant / if(dureeMois BETWEEN 1 AND 1200, dureeMois, NULL)) AS monthly_p50
    FROM {sql.CONTRACTS} WHERE cpv_class IS NOT NULL AND montant IS NOT NULL
    GROUP BY ALL
"""

BUYER_OPENNESS = f"""
    WITH contracts AS {sql.CONTRACTS}, shares AS (
        SELECT acheteur_id, sum(montant) / sum(sum(montant)) OVER (PARTITION BY acheteur_id) AS part
        FROM contracts WHERE montant IS NOT NULL AND titulaire_id IS NOT NULL
        GROUP BY acheteur_id, titulaire_id
    )
    SELECT acheteur_id, count(*) AS contracts,
           avg((titulaire_categorie = 'PME')::INT) AS sme_share,
           avg((titulaire_departement_nom = acheteur_departement_nom)::INT) AS local_share,
           avg((offresRecues = 1)::INT) FILTER (offresRecues >= 1) AS single_bid_share,
           (SELECT sum(part * part) FROM shares s WHERE s.acheteur_id = c.acheteur_id)
               AS concentration
    FROM contracts c WHERE acheteur_id IS NOT NULL GROUP BY acheteur_id
"""

OPPORTUNITY_BRIEFS = f"""
    SELECT uid, dureeRestanteMois, montant, p50 AS typical_amount, montant / p50 AS price_index,
           acheteur_id, sme_share, single_bid_share
    FROM (SELECT *, {sql.cpv_prefix(4)} AS cpv_class FROM {sql.CONTRACTS} WHERE {sql.IS_DUE})
    LEFT JOIN ({PRICE_BENCHMARKS}) USING (cpv_class, acheteur_region_nom)
    LEFT JOIN ({BUYER_OPENNESS}) USING (acheteur_id)
"""

OVERLOOKED_OPPORTUNITIES = f"""
    SELECT checked.*, objet, montant, acheteur_nom, acheteur_departement_nom
    FROM ({REMAINING_MONTHS_CHECK}) checked JOIN {sql.CONTRACTS} USING (uid)
    ANTI JOIN {sql.OPPORTUNITIES} USING (uid)
    WHERE computed_months > 0 AND computed_months <= 12
"""

OPPORTUNITIES_AS_OF = f"""
    SELECT as_of, uid, modification_id, end_date, months_left,
           {sql.null_if_implausible("montant")} AS montant, codeCPV, acheteur_nom, acheteur_departement_nom
    FROM {sql.contracts_as_of("['2024-02-29', '2026-09-14', '2027-03-01']")}
    WHERE months_left > 0 AND months_left <= 12
"""

OPPORTUNITY_RIVALS = f"""
    WITH classed AS MATERIALIZED (SELECT *, {sql.cpv_prefix(4)} AS cpv_class FROM {sql.CONTRACTS}),
    rivals AS (
        SELECT o.uid, h.titulaire_id, bool_or(won.uid = o.uid) AS incumbent,
               count(*) FILTER (won.acheteur_id = o.acheteur_id) AS buyer_wins,
               count(*) FILTER (won.acheteur_departement_nom = o.acheteur_departement_nom)
                   AS local_wins
        FROM (SELECT * FROM classed WHERE {sql.IS_DUE}) o
        JOIN classed won USING (cpv_class) JOIN {sql.CONTRACT_HOLDERS} h ON h.uid = won.uid
        GROUP BY ALL HAVING buyer_wins + local_wins > 0
    )
    SELECT uid,
           row_number() OVER (
               PARTITION BY uid ORDER BY buyer_wins DESC, local_wins DESC, titulaire_id
           )::INT AS position,
           titulaire_id, firm_name, size_class, buyer_wins, local_wins, incumbent
    FROM rivals LEFT JOIN firms ON siret = titulaire_id
    QUALIFY position <= 5
"""

YEARLY_RUNNING_SPEND = f"""
    SELECT {sql.cpv_prefix(4)} AS cpv_class, acheteur_departement_nom,
           year({sql.add_months("dateNotification", "elapsed")})::INT AS spend_year,
           count(DISTINCT uid) AS contracts, sum(part) AS spend,
           coalesce(sum(part) FILTER (titulaire_categorie = 'PME'), 0) AS sme_spend
    FROM (
        SELECT *, montant / floor(dureeMois) AS part,
               unnest(range(floor(dureeMois)::INT)) AS elapsed
        FROM {sql.CONTRACTS}
        WHERE montant IS NOT NULL AND dateNotification IS NOT NULL AND dureeMois BETWEEN 1 AND 1200
    )
    GROUP BY ALL
"""

SME_SHARE_ALL_HOLDERS = f"""
    WITH holders AS (
        SELECT uid, row_no, titulaire_categorie FROM {sql.CURRENT_ROWS}
        QUALIFY row_number() OVER (PARTITION BY uid, titulaire_id ORDER BY row_no) = 1
    )
    SELECT h.titulaire_categorie, count(*) FILTER (h.row_no = c.row_no) AS first_contracts,
           count(DISTINCT uid) AS any_contracts, sum(part) AS shared_contracts,
           coalesce(sum(part * montant), 0) AS shared_amount
    FROM (SELECT *, 1 / count(*) OVER (PARTITION BY uid) AS part FROM holders) h
    JOIN {sql.CONTRACTS} c USING (uid)
    GROUP BY ALL
"""

INCUMBENT_EXPOSURE = f"""
    SELECT h.titulaire_id, firm_name, count(*) AS running,
           count(*) FILTER ({sql.IS_DUE}) AS expiring,
           coalesce(sum(montant) FILTER ({sql.IS_DUE}), 0) AS expiring_amount
    FROM {sql.CONTRACT_HOLDERS} h JOIN {sql.CONTRACTS} c USING (uid)
    LEFT JOIN firms ON siret = h.titulaire_id
    WHERE {sql.nan_to_null("dureeRestanteMois")} > 0
    GROUP BY ALL
"""

FIRM_MATCHES = f"""
    SELECT siret,
           (row_number() OVER (
               PARTITION BY siret ORDER BY probability DESC, dureeRestanteMois, uid
           ))::INT AS position,
           uid, probability, dureeRestanteMois
    FROM {_FIRMS} f JOIN {_ACTIVITY_CPV_PROBABILITIES} l USING (activity)
    JOIN {sql.CONTRACTS} c ON acheteur_departement_nom = department AND left(codeCPV, 8) = cpv_code
    WHERE size_class = 'PME' AND {sql.IS_DUE}
    QUALIFY position <= 10
"""

MATCH_HIT_RATE = f"""
    SELECT f.activity, count(*) AS contracts, count(DISTINCT siret) AS winners,
           count(code) AS coded, count(probability) AS hits,
           count(probability) / nullif(count(code), 0) AS hit_rate
    FROM (SELECT titulaire_id, {sql.cpv_prefix(8)} AS code FROM {sql.CONTRACTS})
    JOIN {_FIRMS} f ON siret = titulaire_id AND f.activity IS NOT NULL
    LEFT JOIN {_ACTIVITY_CPV_PROBABILITIES} l ON l.activity = f.activity AND cpv_code = code
    GROUP BY f.activity
"""
