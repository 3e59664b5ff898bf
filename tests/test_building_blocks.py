"""Test generic operators against brute-force results on small inputs with skewed keys."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from tenderflow.operators.graphs import (
    find_connected_components,
    find_roots,
    shared_groups,
)
from tenderflow.operators.joins import lookup_join
from tenderflow.operators.partners import count_partners
from tenderflow.operators.quantiles import exact_quantiles
from tenderflow.operators.ranking import numbered
from tenderflow.operators.sequences import with_next_row
from tenderflow.operators.similarity import generate_candidate_pairs, find_nearest_sets
from tests.support import (
    assert_same_rows,
    connected_components,
    physical_plan,
    rows,
    make_sized_dataframe,
)

QUANTILES = {"lowest": 0.0, "p25": 0.25, "p50": 0.5, "p99": 0.99, "highest": 1.0}


@pytest.mark.parametrize("task_bytes", ["128m", "1k"])
def test_quantiles_match_numpy(spark, settings, task_bytes):
    settings({"spark.sql.files.maxPartitionBytes": task_bytes})
    rng = random.Random(1)
    groups = {
        "wide": [rng.lognormvariate(11, 2) for _ in range(3000)],
        "narrow": [1000 + rng.random() / 100 for _ in range(501)],
        "signed": [-1e300, -5.0, -0.0, 0.0, 1e-300, 2.0, 1e300, None],
        "hot value": [7.0] * 1000 + [1.0, 9.0],
        "next doubles": [1 + step * 2.0**-52 for step in range(100)],
        "two": [1.0, 1e9],
        None: [3.5],
        "no values": [None, None],
    }
    df = make_sized_dataframe(
        spark, [(k, v) for k in groups for v in groups[k]], "key string, value double"
    )
    expected = []
    for key, values in groups.items():
        non_null = [value for value in values if value is not None]
        quantiles = (
            np.quantile(non_null, list(QUANTILES.values())).tolist()
            if non_null
            else [None] * 5
        )
        expected.append((key, len(values), len(non_null), *quantiles))
    assert_same_rows(
        exact_quantiles(df, ["key"], "value", QUANTILES).drop("total"), expected
    )


def test_ungrouped_quantiles_always_return_one_row(spark):
    df = make_sized_dataframe(
        spark, [(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "value double"
    )
    assert rows(exact_quantiles(df, [], "value", {"median": 0.5})) == [
        (5, 4, 16.0, 2.5)
    ]
    assert rows(exact_quantiles(df.limit(0), [], "value", {"median": 0.5})) == [
        (0, 0, None, None)
    ]


def test_median_handles_infinite_values(spark):
    df = make_sized_dataframe(spark, [(-np.inf,), (1.0,), (np.inf,)], "value double")
    assert rows(exact_quantiles(df, [], "value", {"median": 0.5}), "median") == [(1.0,)]


@pytest.fixture
def hot_facts(spark):
    """Return a skewed 30,000-row fact table: a third have key 0 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 > 1 THEN id END AS key"
    return spark.range(30_000).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, hot_facts, no_broadcast, how):
    lookup_df = spark.range(20_000).selectExpr("id DIV 2 AS key", "id AS found")
    salted_df = lookup_join(hot_facts, lookup_df, ["key"], ["id"], how)
    assert "_salt" in physical_plan(salted_df)
    assert Counter(rows(salted_df)) == Counter(
        rows(hot_facts.join(lookup_df, "key", how))
    )


def test_salted_join_distributes_hot_keys_across_partitions(
    spark, hot_facts, no_broadcast, settings
):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    joined_df = lookup_join(
        hot_facts, spark.range(30_000).toDF("key"), ["key"], ["id"], "left"
    )
    max_partition_rows = max(
        Counter(rows(joined_df.select(spark_partition_id()))).values()
    )
    assert max_partition_rows < 3 * 30_000 / 32


def test_small_lookup_is_broadcast_without_salt(spark, hot_facts):
    plan = physical_plan(
        lookup_join(hot_facts, spark.range(5).toDF("key"), ["key"], ["id"])
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_lookup_join_rejects_full_outer_join(hot_facts):
    with pytest.raises(ValueError, match="full"):
        lookup_join(hot_facts, hot_facts, ["key"], ["id"], "full")


def test_large_report_is_numbered_without_row_number_window(spark, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    report_df = numbered(spark.range(1000), [desc("id")])
    assert rows(report_df) == [
        (1000 - position, position) for position in range(1, 1001)
    ]
    assert "row_number" not in physical_plan(report_df)


def test_next_row_is_found_across_blocks(spark):
    sequences = {
        "a": [-9, -1, 0, 3, 4, 5, 40, 41, 100],
        "b": [17, 90],
        "c": [2],
        "d": [8],
    }
    records = [(key, number, -number) for key in sequences for number in sequences[key]]
    result_df = with_next_row(
        make_sized_dataframe(spark, records, "k string, n int, v int"),
        "k",
        "n",
        ["v"],
        4,
    )
    expected = [
        (key, number, next_number, None if next_number is None else -next_number)
        for key, sequence in sequences.items()
        for number, next_number in zip(sequence, [*sequence[1:], None])
    ]
    assert_same_rows(result_df.select("k", "n", "next.*"), expected)


def test_find_roots_handles_long_chains_and_cycles(spark):
    chain = [(node, node - 1, node != 30) for node in range(1, 41)]
    cycle_and_tail = [
        (100, 101, True),
        (101, 102, True),
        (102, 100, True),
        (103, 100, None),
    ]
    star = [(node, 40, None) for node in range(200, 260)]
    edges_df = make_sized_dataframe(
        spark, chain + cycle_and_tail + star, "node int, parent int, marked boolean"
    )
    expected = [
        (node, 0, node, node if node < 30 else node - 30, False) for node, _, _ in chain
    ]
    expected += [(node, None, None, None, True) for node, _, _ in cycle_and_tail]
    expected += [(node, 0, 41, 0, False) for node, _, _ in star]
    assert_same_rows(find_roots(edges_df), expected)


def test_connected_components_span_long_shuffled_chains(spark):
    path = random.Random(3).sample(range(150), 150)
    memberships = [
        (edge, member) for edge in range(149) for member in path[edge : edge + 2]
    ]
    memberships += [(500, member) for member in range(200, 300)] + [
        (501, 299),
        (501, 199),
    ]
    memberships += [(None, 400), (None, 401), (502, 402), (502, 402)]
    df = make_sized_dataframe(spark, memberships, "group int, member int")
    result_df = find_connected_components(
        df.select("member").distinct(), shared_groups(df)
    )
    assert_same_rows(
        result_df,
        [(m, min(c), len(c)) for m, c in connected_components(memberships).items()],
    )


@pytest.mark.parametrize("max_sparse", [0, 3, 16])
def test_partner_counts_are_exact_for_any_bitmap_threshold(spark, settings, max_sparse):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": str(max_sparse != 3)})
    rng = random.Random(4)
    sizes = [120, 110, 100, 20, 20] + [1, 2, 3, 5] * 20
    groups = [rng.sample(range(300), size) for size in sizes]
    groups.append(groups[1])
    partners = defaultdict(set)
    for left, right in (pair for group in groups for pair in combinations(group, 2)):
        partners[left].add(right)
        partners[right].add(left)
    memberships = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]
    shared_df = shared_groups(
        make_sized_dataframe(spark, memberships, "group int, member int")
    )
    counts_df = count_partners(shared_df, max_sparse)
    assert_same_rows(
        counts_df,
        [(member, len(partner_ids)) for member, partner_ids in partners.items()],
    )


def test_partners_in_large_overlapping_groups_are_counted_across_blocks(spark):
    num_members, num_groups = 70_000, 12
    is_member = np.random.default_rng(0).random((num_members, num_groups)) < 0.3
    memberships_df = make_sized_dataframe(
        spark, np.argwhere(is_member).tolist(), "member int, group int"
    )
    group_masks = is_member @ (1 << np.arange(num_groups))
    mask_counts = np.bincount(group_masks, minlength=1 << num_groups)
    all_masks = np.arange(1 << num_groups)
    overlap_counts = [
        int(mask_counts[all_masks & mask > 0].sum()) for mask in all_masks
    ]
    expected = {
        member: overlap_counts[mask] - 1
        for member, mask in enumerate(group_masks)
        if mask
    }
    assert dict(rows(count_partners(shared_groups(memberships_df)))) == expected


def test_candidate_count_scales_linearly_for_similar_sets(spark):
    def count_candidates(num_sets: int) -> int:
        words_expr = (
            "array(1, 2, 3, 4, 5, 100 + id % 97, 200 + id % 89, 1000 + id) AS words"
        )
        sets_df = spark.range(num_sets).selectExpr(
            "0 AS block", "id % 4 > 0 AS in_corpus", "id", words_expr
        )
        return generate_candidate_pairs(sets_df).count()

    assert count_candidates(20_000) <= 15 * count_candidates(2000)


def brute_force_lsh_candidates(sets_df) -> list[tuple[int, int]]:
    hashed_df = sets_df.withColumn("turn", expr("explode(sequence(1, 24))")).selectExpr(
        "id",
        "in_corpus",
        "struct(turn, block, floor(log(3, size(words)) + turn / 24))",
        "sort_array(transform(words, word -> xxhash64(turn, word)))",
    )
    shortest_by_band, probes = {}, []
    for set_id, in_corpus, bucket, hashes in sorted(
        hashed_df.collect(), key=lambda r: (len(r[3]), r)
    ):
        bands = [(bucket, "whole", *hashes)] if bucket.turn == 1 else []
        bands += [(bucket, *hashes[:width]) for width in (6, 4, 3, 2, 1)]
        if in_corpus:
            shortest_by_band.update(
                {band: set_id for band in bands if band not in shortest_by_band}
            )
        else:
            probes.append((set_id, bands))
    candidates = (
        (set_id, [shortest_by_band[b] for b in bands if b in shortest_by_band])
        for set_id, bands in probes
    )
    return sorted({(set_id, matches[0]) for set_id, matches in candidates if matches})


@pytest.mark.parametrize("partitions", ["2", "150"])
def test_splitting_skewed_bands_preserves_candidates(spark, settings, partitions):
    settings({"spark.sql.shuffle.partitions": partitions})
    rng, sets = random.Random(11), []
    for n in range(1500):
        template = rng.choice([[], [100, 101], [*range(100, 130)], [*range(100, 130)]])
        words = sorted(rng.sample(range(40), rng.randint(not template, 5))) + template
        sets.append((rng.choice("xxxy"), rng.random() < 0.7, n, words))
    df = make_sized_dataframe(
        spark, sets, "block string, in_corpus boolean, id int, words array<int>"
    )
    assert sorted(rows(generate_candidate_pairs(df))) == brute_force_lsh_candidates(df)


def test_nearest_set_search_has_high_recall(spark):
    rng = random.Random(5)
    sets = [
        (rng.choice("xy"), rng.random() < 0.7, n, sorted(rng.sample(range(25), n % 13)))
        for n in range(400)
    ]
    expected = []
    for block, _, set_id, words in (
        entry for entry in sets if not entry[1] and entry[3]
    ):
        corpus = (
            set(candidate)
            for b, in_corpus, _, candidate in sets
            if in_corpus and b == block
        )
        max_jaccard = max(
            len(candidate & set(words)) / len(candidate | set(words))
            for candidate in corpus
        )
        expected += [(set_id, max_jaccard)] if max_jaccard >= 0.5 else []
    df = make_sized_dataframe(
        spark, sets, "block string, in_corpus boolean, id int, words array<int>"
    )
    assert len(expected) > 20
    actual = rows(find_nearest_sets(df, 0.5), "id", "similarity")
    assert all(similarity <= dict(expected)[set_id] for set_id, similarity in actual)
    assert len(set(actual) & set(expected)) >= 0.9 * len(expected)
