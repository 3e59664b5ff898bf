"""DuckDB reference SQL for the renewal queries, using brute-force candidate matching."""

from tenderflow.plans import shared_sql as sql

_END_DATE = sql.add_months(
    "dateNotification", "if(dureeMois BETWEEN 12 AND 1200, dureeMois, NULL)"
)

RENEWAL_PREDECESSORS = f"""
    WITH dated AS (SELECT *, {sql.cpv_prefix(8)} AS code, {_END_DATE} AS ends_on FROM {sql.CONTRACTS})
    SELECT c.uid, p.uid AS previous_uid, (c.dateNotification - p.ends_on)::INT AS gap_days,
           c.titulaire_id = p.titulaire_id AS same_holder, c.montant / p.montant AS amount_ratio
    FROM dated c JOIN dated p USING (acheteur_id, code)
    WHERE abs(gap_days) <= 180
    QUALIFY row_number() OVER (PARTITION BY c.uid ORDER BY abs(gap_days), p.ends_on, p.uid) = 1
"""

RENEWAL_CHAINS = f"""
    WITH RECURSIVE links AS MATERIALIZED ({RENEWAL_PREDECESSORS}), walks AS (
        SELECT uid, uid AS first_uid, 0 AS renewals, 0 AS holder_streak
        FROM {sql.CONTRACTS} WHERE {sql.IS_DUE}
        UNION ALL
        SELECT w.uid, previous_uid, renewals + 1,
               holder_streak + if(holder_streak = renewals AND same_holder, 1, 0)
        FROM walks w JOIN links l ON l.uid = w.first_uid
    )
    SELECT * FROM walks QUALIFY row_number() OVER (PARTITION BY uid ORDER BY renewals DESC) = 1
"""

RENEWAL_OUTCOMES = f"""
    SELECT {sql.cpv_prefix(2)} AS division, count(*) AS renewals,
           1 - avg(same_holder::INT) AS new_holder_share,
           median(amount_ratio) AS median_amount_ratio
    FROM ({RENEWAL_PREDECESSORS}) JOIN {sql.CONTRACTS} USING (uid)
    GROUP BY ALL
"""

_BACKTEST_DATES = "[make_date(year, 1, 1) FOR year IN range(2018, 2026)]"

EXPIRY_SIGNAL_BACKTEST = f"""
    WITH running AS (
        SELECT *, {sql.cpv_prefix(8)} AS code FROM {sql.contracts_as_of(_BACKTEST_DATES)}
        WHERE months_left > 0 AND acheteur_id IS NOT NULL AND code IS NOT NULL
    ), outcomes AS (
        SELECT as_of, r.uid, left(r.code, 2) AS division, months_left <= 12 AS due,
               min(award.dateNotification - end_date) AS gap
        FROM running r LEFT JOIN (SELECT *, {sql.cpv_prefix(8)} AS code FROM {sql.CONTRACTS}) award
          ON award.acheteur_id = r.acheteur_id AND award.code = r.code AND award.uid <> r.uid
         AND award.dateNotification > as_of AND award.dateNotification <= as_of + INTERVAL 18 MONTH
        GROUP BY ALL
    )
    SELECT as_of, division, due, count(*) AS contracts, count(gap) AS retendered,
           retendered / contracts AS rate, median(gap::DOUBLE) AS median_gap_days
    FROM outcomes GROUP BY as_of, division, due
"""
