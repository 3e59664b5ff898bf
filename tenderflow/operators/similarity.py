"""Approximate nearest-neighbor search over word sets by Jaccard similarity.

Templated texts produce a quadratic number of similar pairs, too many to enumerate. For each of
several random word permutations, a set is hashed into MinHash bands of its first 1, 2, 3, 4 and 6
words, with sets of similar size. A query uses the widest band that contains a corpus set, so the
search is more selective in a denser corpus (Bawa, Condie and Ganesan, "LSH Forest", 2005).

All sets in a band share the band's words with the query, so among those with no further overlap,
the smallest is the most similar. Sets with more overlap are found under other permutations. Each
query thus gets one candidate per permutation, and the cost is linear in the number of sets
regardless of how similar they are.

A set has over a hundred bands, too many to shuffle. However, a permutation's bands are nested, and
all fall within one bucket: the sets in a block that have the same first word. Each set is therefore
shuffled once per word that ranks first in some permutation, and its bands are computed after the
shuffle. A hot bucket or band that is too large for one task is split into its nested bands.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    array_union,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    explode_outer,
    floor,
    get,
    lit,
    log,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tenderflow.operators.joins import lookup_join
from tenderflow.operators.ranking import first_per_group
from tenderflow.operators.sizing import shuffle_partitions
from tenderflow.sources.scratch import materialize

NUM_PERMUTATIONS = 24
BAND_WIDTHS = (1, 2, 3, 4, 6)

# Set sizes in a band differ by less than this factor. Size class boundaries vary by permutation.
SIZE_RATIO = 3.0

# Average number of entries that a task sorts in memory. An entry is one (set, permutation) pair.
ENTRIES_PER_TASK = 1_000_000

# Number of sets sampled per task to estimate bucket and band sizes.
SAMPLED_SETS_PER_TASK = 50


def _permutation_ids(num_permutations: int) -> Column:
    return sequence(lit(1), lit(num_permutations))


def _sorted_word_hashes(order: Column) -> Column:
    return sort_array(transform("words", lambda word: xxhash64(order, word)))


def _bucket_key(order: Column) -> Column:
    """Hash the block and the first word under permutation `order`.

    The same block and word produce the same key in every permutation.
    """
    hashed_words = transform(
        "words", lambda word: struct(xxhash64(order, word), word.alias("word"))
    )
    return xxhash64("block", array_min(hashed_words)["word"])


def _band_keys(
    word_hashes: Column, order: Column, num_permutations: int
) -> list[Column]:
    """Return a set's band keys under permutation `order`, narrowest first.

    In the first permutation, the widest band covers the entire set.
    """
    size_class = floor(log(SIZE_RATIO, size("words")) + order / num_permutations)
    size_class_key = xxhash64("block", size_class)
    bands = [
        xxhash64(size_class_key, F.slice(word_hashes, 1, width))
        for width in BAND_WIDTHS
    ]
    return [
        *bands,
        when(order == 1, xxhash64(size_class_key, "words")).otherwise(bands[-1]),
    ]


def _find_hot_keys(
    sets_df: DataFrame, num_sets: int, num_permutations: int, num_partitions: int
) -> list[int]:
    """Return the bucket and band keys estimated to fill over half a task (at most a few per task).

    The estimate only affects partitioning, never which candidate pairs are generated.
    """
    sample_step = max(num_sets // (SAMPLED_SETS_PER_TASK * num_partitions), 1)
    order = col("order")
    keys = array(
        _bucket_key(order),
        *_band_keys(_sorted_word_hashes(order), order, num_permutations),
    )
    key_counts_df = (
        sets_df.filter(pmod(xxhash64("id"), sample_step) == 0)
        .withColumn("order", explode(_permutation_ids(num_permutations)))
        .select(explode(array_distinct(keys)).alias("key"))
        .groupBy("key")
        .count()
    )
    task_capacity = (
        max(num_sets / sample_step / num_partitions, SAMPLED_SETS_PER_TASK)
        * num_permutations
    )
    return [
        key
        for key, _ in key_counts_df.filter(col("count") > task_capacity / 2).collect()
    ]


def _partition_sets(
    sets_df: DataFrame, hot_keys: list[int], num_permutations: int, num_partitions: int
) -> DataFrame:
    """Return one row per set and permutation (`order`), partitioned by `home`.

    The partition key is the set's bucket, or its first non-hot band if the bucket is hot.
    If even the widest band is hot, that band's key is salted.
    """

    def get_partition_key(bucket: Column, index: Column) -> Column:
        bands = _band_keys(_sorted_word_hashes(index + 1), index + 1, num_permutations)
        non_hot_bands = F.filter(array(*bands), lambda band: ~band.isin(hot_keys))
        salted_key = xxhash64(bands[-1], pmod(xxhash64("id"), num_partitions))
        return when(
            bucket.isin(hot_keys), coalesce(get(non_hot_bands, 0), salted_key)
        ).otherwise(bucket)

    all_permutations = _permutation_ids(num_permutations)
    local_permutations = F.filter(
        all_permutations, lambda order: get("homes", order - 1) == col("home")
    )
    return (
        # Sorting reduces the shuffle size, since similar adjacent rows compress well.
        sets_df.repartitionByRange(num_partitions, "block", "words", "id")
        .sortWithinPartitions("block", "words")
        .withColumn(
            "homes",
            transform(transform(all_permutations, _bucket_key), get_partition_key),
        )
        .withColumn("home", explode(array_distinct("homes")))
        .select(
            "id",
            local_permutations.alias("orders"),
            "in_corpus",
            "home",
            "block",
            "words",
        )
        .repartition(num_partitions, "home")
        .withColumn("order", explode_outer("orders"))
    )


def _match_within_partitions(
    entries_df: DataFrame, hot_keys: list[int], num_permutations: int
) -> DataFrame:
    """Assign each query entry a `match_id` from its widest non-hot band containing a corpus set.

    Hot bands span multiple partition keys, so they are recorded in `crowds` and resolved later. The
    smallest corpus set for each of those partition keys is also kept as a candidate for that step.
    """
    order = col("order")
    bands = {
        f"band_{n}": band
        for n, band in enumerate(_band_keys(col("shuffled"), order, num_permutations))
    }
    matches_df = (
        entries_df.withColumns(
            {"shuffled": _sorted_word_hashes(order), "size": size("words")}
        )
        .withColumns(bands)
        .withColumn("crowds", F.filter(array(*bands), lambda band: band.isin(hot_keys)))
        .withColumn("shortest", when(col("in_corpus"), struct("size", "id")))
        .withColumn("match_id", lit(None))
    )
    # Process bands from widest to narrowest, so that all windows share one sort.
    for level in reversed(range(len(bands))):
        band_window = Window.partitionBy("home", *list(bands)[: level + 1])
        candidate_id = when(size("crowds") <= level, col("shortest.id"))
        matches_df = matches_df.withColumn(
            "shortest", F.min("shortest").over(band_window)
        )
        matches_df = matches_df.withColumn(
            "match_id", coalesce("match_id", candidate_id)
        )
    filtered_df = matches_df.filter(
        "NOT in_corpus OR (size(crowds) > 0 AND id = shortest.id)"
    )
    return filtered_df.select("id", "in_corpus", "size", "order", "match_id", "crowds")


def _match_in_hot_bands(local_matches_df: DataFrame) -> DataFrame:
    """Return (`id`, `match_id`) for query entries whose only candidates are in hot bands."""
    bands_df = local_matches_df.select("*", posexplode("crowds").alias("level", "band"))
    postings_df = bands_df.filter("in_corpus").selectExpr(
        "band", "size", "id AS match_id"
    )
    smallest_sets_df = first_per_group(
        postings_df, ["band"], ["size", "match_id"]
    ).drop("size")
    unmatched_df = bands_df.filter("NOT in_corpus AND match_id IS NULL").drop(
        "match_id"
    )
    grouped_entries = unmatched_df.join(broadcast(smallest_sets_df), "band").groupBy(
        "id", "order"
    )
    return grouped_entries.agg(max_by("match_id", "level").alias("match_id")).drop(
        "order"
    )


def generate_candidate_pairs(
    sets_df: DataFrame, num_permutations: int = NUM_PERMUTATIONS
) -> DataFrame:
    """Return the distinct (`id`, `match_id`) pairs of queries and their candidate corpus sets."""
    num_sets = sets_df.count()
    num_partitions = max(
        shuffle_partitions(sets_df),
        ceil(num_sets * num_permutations / ENTRIES_PER_TASK),
    )
    hot_keys = _find_hot_keys(sets_df, num_sets, num_permutations, num_partitions)
    entries_df = _partition_sets(sets_df, hot_keys, num_permutations, num_partitions)
    local_matches_df = materialize(
        _match_within_partitions(entries_df, hot_keys, num_permutations), "meetings"
    )
    local_pairs_df = local_matches_df.filter(
        "NOT in_corpus AND match_id IS NOT NULL"
    ).select("id", "match_id")
    return local_pairs_df.unionByName(_match_in_hot_bands(local_matches_df)).distinct()


def find_nearest_sets(
    sets_df: DataFrame, min_similarity: float, num_permutations: int = NUM_PERMUTATIONS
) -> DataFrame:
    """Return the queries that match a corpus set in their block, with `match_id` and `similarity`.

    `sets_df` is read several times. It has the columns `block`, `in_corpus` (false for a query), a
    unique `id`, and `words`, a sorted array of distinct words. Identical sets are deduplicated
    before the search.

    Similarities are exact, and matches below `min_similarity` are dropped. An identical set is
    always found. Any other match is very likely the best or close to it, and accuracy improves
    with `num_permutations`.
    """
    dedup_keys = [xxhash64("words"), "block", "in_corpus", "words"]
    non_empty_df = sets_df.filter(size("words") > 0).select(
        "block", "in_corpus", "id", "words"
    )
    distinct_df = materialize(
        first_per_group(non_empty_df, dedup_keys, ["id"]), "word-sets"
    )

    queries_df = distinct_df.filter("NOT in_corpus").drop("in_corpus")
    corpus_df = distinct_df.filter("in_corpus").selectExpr(
        "id AS match_id", "words AS theirs"
    )
    pairs_df = materialize(
        generate_candidate_pairs(distinct_df, num_permutations), "candidates"
    )
    intersection = array_intersect("words", "theirs")
    union = array_union("words", "theirs")
    scored_df = (
        lookup_join(pairs_df, corpus_df, ["match_id"], spread_by=["id"])
        .join(queries_df, "id")
        .withColumn("similarity", size(intersection) / size(union))
        .filter(col("similarity") >= min_similarity)
    )
    best_matches_df = first_per_group(
        scored_df, ["id"], [desc("similarity"), "match_id"]
    ).drop("id", "theirs")
    all_queries_df = sets_df.filter("NOT in_corpus")
    return lookup_join(
        all_queries_df,
        materialize(best_matches_df, "matches"),
        ["block", "words"],
        ["id"],
    )
