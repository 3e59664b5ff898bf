"""Compare named queries that have no reference SQL with brute-force Python implementations."""

import math
import re
import statistics
from collections import Counter, defaultdict

from tenderflow.plans import shared_sql as sql
from tenderflow.schema import CONTRACT_TYPE_LABELS
from tests.support import (
    assert_same_rows,
    connected_components,
    fold,
    parametrize_queries,
    word_set,
)


@parametrize_queries("fold_accents")
def test_fold_accents(outcome):
    raw_rows = outcome.sql("SELECT row_no, objet, acheteur_nom FROM awards_raw")
    assert_same_rows(
        outcome.rows, [(n, fold(text), fold(buyer)) for n, text, buyer in raw_rows]
    )


@parametrize_queries("canonical_contract_types")
def test_canonical_contract_types(outcome):
    expected = []
    for raw_type, count in outcome.sql(
        "SELECT nature, count(*) FROM awards_raw GROUP BY nature"
    ):
        key = fold((raw_type or "").strip().lower())
        expected.append(
            (raw_type, CONTRACT_TYPE_LABELS.get(key, key.capitalize()), count)
        )
    assert_same_rows(outcome.rows, expected)


@parametrize_queries("sample_descriptions")
def test_sample_descriptions(outcome):
    texts = dict(
        outcome.sql("SELECT row_no, objet FROM awards_raw WHERE objet IS NOT NULL")
    )
    assert len(dict(outcome.rows)) == len(outcome.rows) == min(15, len(texts))
    assert all(excerpt == texts[row_no][:110] for row_no, excerpt in outcome.rows)


@parametrize_queries("framework_roots")
def test_framework_roots(outcome):
    months_expr = sql.nan_to_null("dureeRestanteMois")
    contracts = outcome.sql(
        f"SELECT uid, idAccordCadre, {months_expr} FROM {sql.CONTRACTS}"
    )
    months_left = {uid: months for uid, _, months in contracts}
    parents = {
        uid: parent
        for uid, parent, _ in contracts
        if parent in months_left and parent != uid
    }
    expected = []
    for uid in (uid for uid, parent, _ in contracts if parent is not None):
        path = [uid]
        while path[-1] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        root = path[-1]
        root_fields = (
            (None, None, None)
            if root in parents
            else (root, len(path) - 1, months_left[root])
        )
        expected.append((uid, *root_fields, root in parents))
    assert_same_rows(outcome.rows, expected)


def compute_buyer_components(outcome) -> dict[str, set[str]]:
    memberships = []
    for buyer_id, name, department in outcome.sql(
        """SELECT DISTINCT acheteur_id, acheteur_nom, acheteur_departement_code
           FROM awards_raw WHERE acheteur_id IS NOT NULL"""
    ):
        key = re.sub("[^a-z0-9]", "", fold(name).lower())
        memberships.append(
            ((key, department) if key and department is not None else None, buyer_id)
        )
    return connected_components(memberships)


@parametrize_queries("buyer_identities")
def test_buyer_identities(outcome):
    expected = [
        (buyer_id, min(ids), len(ids))
        for buyer_id, ids in compute_buyer_components(outcome).items()
    ]
    assert_same_rows(outcome.rows, expected)


@parametrize_queries("top_buyers_united")
def test_top_buyers_united(outcome):
    components = compute_buyer_components(outcome)
    contracts = defaultdict(list)
    for buyer_id, name, amount in outcome.sql(
        f"SELECT acheteur_id, acheteur_nom, montant FROM {sql.CONTRACTS}"
    ):
        if buyer_id is not None:
            contracts[min(components[buyer_id])].append((name, amount))
    buyers = []
    for canonical_id, awards in contracts.items():
        names = sorted(name for name, _ in awards if name is not None)
        total = sum(amount or 0 for _, amount in awards) or None
        most_common_name = statistics.mode(names) if names else None
        buyers.append(
            (
                canonical_id,
                len(components[canonical_id]),
                most_common_name,
                len(awards),
                total,
            )
        )
    buyers.sort(key=lambda buyer: (-math.floor((buyer[-1] or 0) + 0.5), buyer[0]))
    expected = [(*buyer, rank) for rank, buyer in enumerate(buyers[:15], start=1)]
    assert_same_rows(outcome.rows, expected, ordered=True)


@parametrize_queries("holder_networks")
def test_holder_networks(outcome):
    contract_holders = outcome.sql(f"SELECT * FROM {sql.CONTRACT_HOLDERS}")
    holders = defaultdict(set)
    partners = defaultdict(set)
    for uid, holder in contract_holders:
        holders[uid].add(holder)
    for uid, holder in contract_holders:
        partners[holder] |= holders[uid] - {holder}
    expected = [
        (holder, min(component), len(component), len(partners[holder]))
        for holder, component in connected_components(contract_holders).items()
    ]
    assert_same_rows(outcome.rows, expected)


@parametrize_queries("stream_search_alerts")
def test_stream_search_alerts(outcome):
    valid_matches = set(outcome.sql(sql.MATCHING_MESSAGES))
    assert set(outcome.rows) <= valid_matches
    assert sorted(alert[:2] for alert in outcome.rows) == sorted(
        {match[:2] for match in valid_matches}
    )


@parametrize_queries("approx_amount_quantiles")
def test_approx_amount_quantiles(outcome):
    groups = defaultdict(list)
    for division, amount in outcome.sql(
        f"SELECT {sql.cpv_prefix(2)}, montant FROM {sql.CONTRACTS} WHERE montant > 0 ORDER BY montant"
    ):
        groups[division].append(amount)
        groups["all"].append(amount)
    assert Counter(row[0] for row in outcome.rows) == Counter(list(groups))
    for division, count, min_amount, *estimates, max_amount in outcome.rows:
        amounts = groups[division]
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.001) * count), 1)
            max_rank = min(math.ceil((quantile + 0.001) * count) + 1, count)
            assert amounts[min_rank - 1] <= estimate <= amounts[max_rank - 1]


@parametrize_queries("approx_distinct_counts")
def test_approx_distinct_counts(outcome):
    periods = defaultdict(list)
    for day, *keys in outcome.sql(
        "SELECT datePublicationDonnees::VARCHAR, uid, acheteur_id, titulaire_id FROM awards_raw"
    ):
        for period in ("all", *((day[:7], day[:4]) if day else ("unknown",))):
            periods[period].append(keys)
    assert sorted(row[0] for row in outcome.rows) == sorted(periods)
    for period, row_count, *estimates in outcome.rows:
        assert row_count == len(periods[period])
        for estimate, keys in zip(estimates, zip(*periods[period])):
            exact = len(set(keys) - {None})
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


@parametrize_queries("similar_past_contracts")
def test_similar_past_contracts(outcome):
    past_contracts = defaultdict(dict)
    opportunities = []
    for uid, text, department, months_left, amount in outcome.sql(
        f"""SELECT uid, objet, acheteur_departement_nom, dureeRestanteMois, montant
            FROM {sql.CONTRACTS}
            WHERE acheteur_departement_nom IS NOT NULL AND dureeRestanteMois IS NOT NULL"""
    ):
        if months_left <= 0 and amount is not None:
            past_contracts[department][uid] = (word_set(text), amount)
        elif 0 < months_left <= 12 and word_set(text):
            opportunities.append((uid, word_set(text), department))

    matches = {uid: match for uid, *match in outcome.rows}
    assert len(matches) == len(outcome.rows)
    assert set(matches) <= {uid for uid, _, _ in opportunities}
    recall_hits = []
    for uid, tokens, department in opportunities:
        similarities = {
            past_uid: len(tokens & past_tokens) / len(tokens | past_tokens)
            for past_uid, (past_tokens, _) in past_contracts[department].items()
        }
        max_similarity = max(similarities.values(), default=0)
        if max_similarity >= 0.6:
            recall_hits.append(
                uid in matches and matches[uid][1] >= max_similarity - 0.1
            )
        if uid in matches:
            past_uid, similarity, amount = matches[uid]
            assert (similarity, amount) == (
                similarities[past_uid],
                past_contracts[department][past_uid][1],
            )
            assert similarity >= 0.5
    assert sum(recall_hits) >= 0.98 * len(recall_hits)
