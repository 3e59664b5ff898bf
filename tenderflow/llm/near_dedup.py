"""Group near-duplicate documents using MinHash LSH and star-shaped candidate edges.

1. Documents with the same shingle set collapse into one node, so exact duplicates add no more work.
2. Nodes whose signatures match in a band share a bucket. Each bucket generates a star of candidate
   edges from its members to its centre, rather than all pairs.
3. Edges are verified against the full sets: first each node's most frequent candidate edge, then
   all edges that still connect different components.
4. A star misses pairs that are similar to each other but not to its centre. To find those, nodes in
   buckets that still span multiple components go through an exact prefix filter.

Bucket sizes are not capped, so a similar pair is missed only if it shares no bucket. With the default
bands, the false negative rate is about 1 in 100,000 at a similarity of 0.8, and far lower above it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    least,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
)

from tenderflow.llm.arrays import chunk_batches, list_array, counts_to_offsets
from tenderflow.llm.corpus import DOCUMENT_KEY, document_key, store, sanitized_text
from tenderflow.llm.minhash import (
    band_buckets,
    probe_order,
    shingle_sets,
    compute_signature,
)
from tenderflow.operators.graphs import contract_to_stars
from tenderflow.operators.joins import lookup_join
from tenderflow.sources.snapshots import empty_dataframe


def _compute_signatures(
    texts: DataFrame, shingle_words: int, bands: int, band_rows: int
) -> DataFrame:
    """Compute each document's shingle set `size`, 128-bit set `digest` and LSH `buckets`."""

    def minhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probe_table = probe_order(bands * band_rows)
        for batch in chunk_batches(batches):
            sets = shingle_sets(batch["text"], shingle_words)
            buckets = band_buckets(
                np.stack(
                    [compute_signature(shingles, probe_table) for shingles in sets]
                ),
                bands,
            )
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "size": pa.array(map(len, sets), pa.int64()),
                    "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                    "buckets": pa.array(list(buckets.view(np.int64))),
                }
            )

    return texts.mapInArrow(
        minhash_batches,
        f"{DOCUMENT_KEY}, size long, digest binary, buckets array<long>",
    )


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return `bucket`, `node` and the bucket's `centre` for each member of a multi-node bucket."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    centres = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("centre"), count("*").alias("members"))
        .filter("members > 1")
        .drop("members")
    )
    return lookup_join(members, centres, ["bucket"], ["node"])


def _candidate_shingle_sets(
    texts: DataFrame, candidate_nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute `shingles` for candidate nodes only. Most nodes share no bucket and can be skipped."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            sets = shingle_sets(batch["text"], shingle_words)
            flat = np.concatenate(sets).view(np.int64)
            sizes = np.array(list(map(len, sets)))
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "shingles": list_array(flat, counts_to_offsets(sizes)),
                }
            )

    joined = texts.join(
        candidate_nodes.hint("shuffle_hash"), "document"
    ).dropDuplicates(["document"])
    return joined.select("node", "text").mapInArrow(
        shingle_batches, "node long, shingles array<long>"
    )


def _with_component(
    df: DataFrame,
    components: DataFrame,
    node_col: str = "node",
    output_col: str = "group",
) -> DataFrame:
    """Add the current component of each row's node. `components` maps nodes to component ids."""
    joined = df.join(components.toDF(node_col, output_col), node_col, "left")
    return joined.withColumn(output_col, coalesce(output_col, node_col))


def _verify_and_merge(
    components: DataFrame, edges: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Verify candidate edges (`node`, `centre`) by exact Jaccard similarity and merge components."""
    with_node_set = edges.hint("shuffle_hash").join(sets, "node")
    with_both_sets = with_node_set.join(sets.toDF("centre", "others"), "centre")
    overlap = size(array_intersect("shingles", "others"))
    total_size = size("shingles").cast("long") + size("others")
    similar_pairs = with_both_sets.filter(
        (100 + min_percent) * overlap.cast("long") >= min_percent * total_size
    )
    verified_edges = similar_pairs.selectExpr(
        "greatest(node, centre) AS high", "least(node, centre) AS low"
    )
    verified_edges = store(verified_edges, "links")
    return (
        components
        if verified_edges.isEmpty()
        else contract_to_stars(components.union(verified_edges))
    )


def _prefix_postings(labelled_sets: DataFrame, min_percent: int) -> DataFrame:
    """Return each set's prefix: shingles that could be the rarest shared in a cross-component match.

    Only shingles that occur in multiple components qualify. `left` counts a set's qualifying
    shingles from this one on, in ascending frequency order, which is an upper bound on the overlap.
    """
    postings = labelled_sets.select(
        "node",
        "group",
        size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    cross_component_shingles = (
        postings.groupBy("shingle")
        .agg(
            count("*").alias("frequency"),
            (F.min("group") < F.max("group")).alias("crosses"),
        )
        .filter("crosses")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("frequency"), "shingle")
    return (
        lookup_join(postings, cross_component_shingles, ["shingle"], ["node"])
        .withColumn("left", row_number().over(frequency_window).cast("long"))
        .select("shingle", "node", "group", col("size").cast("long"), "left")
        .filter(100 * col("left") >= min_percent * col("size"))
    )


def _remaining_edges(labelled_sets: DataFrame, min_percent: int) -> DataFrame:
    """Generate candidate edges covering every similar pair of sets in different components."""
    postings = store(_prefix_postings(labelled_sets, min_percent), "prefixes")

    # A posting's `left` count limits the size of the sets it can match, and both sides of a pair
    # must satisfy the other's limit (the positional filter of Xiao, Wang, Lin and Yu, 2008).
    max_match_size = floor((100 + min_percent) * col("left") / min_percent) - col(
        "size"
    )
    candidate_shingles = (
        postings.groupBy("shingle", "group")
        .agg(
            count("*").alias("nodes"),
            F.min("size").alias("least"),
            F.max(max_match_size).alias("most"),
        )
        .groupBy("shingle")
        .agg(
            F.max(struct("nodes", "group"))["group"].alias("largest"),
            count("*").alias("groups"),
            F.min("least").alias("least"),
            F.max("most").alias("most"),
        )
        .filter("groups > 1 AND least <= most")
    )
    within_size_bounds = (col("least") <= max_match_size) & (col("size") <= col("most"))
    candidate_postings = lookup_join(
        postings, candidate_shingles, ["shingle"], ["node"]
    ).filter(within_size_bounds)
    candidate_postings = store(candidate_postings, "contested")

    # Every edge has an endpoint outside the shingle's largest component, so skip its self-join.
    other_postings = candidate_postings.filter("group <> largest").select(
        "shingle", struct("node", "group", "size", "left").alias("other")
    )
    max_overlap = least("left", "other.left")
    return (
        lookup_join(candidate_postings, other_postings, ["shingle"], ["node"])
        .filter("group = largest OR group < other.group")
        .filter(
            (100 + min_percent) * max_overlap >= min_percent * expr("size + other.size")
        )
        .selectExpr("node", "other.node AS centre")
        .distinct()
    )


def _find_components(
    texts: DataFrame, nodes: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Map near-duplicate nodes (`high`) to the minimum node of their connected component (`low`)."""
    members = store(_shared_buckets(nodes), "buckets")
    candidate_nodes = nodes.select("document", "node").join(
        members, "node", "left_semi"
    )
    sets = store(_candidate_shingle_sets(texts, candidate_nodes, shingle_words), "sets")
    edges = store(
        members.filter("node <> centre").groupBy("node", "centre").count(), "edges"
    )

    top_edges = edges.groupBy("node").agg(
        expr("max(struct(count, centre)).centre AS centre")
    )
    components = _verify_and_merge(
        empty_dataframe(texts.sparkSession, "high long, low long"),
        top_edges,
        sets,
        min_percent,
    )

    labelled_edges = _with_component(
        _with_component(edges, components), components, "centre", "centre_group"
    )
    cross_component_edges = labelled_edges.filter("group <> centre_group").select(
        "node", "centre"
    )
    components = _verify_and_merge(
        components, cross_component_edges.subtract(top_edges), sets, min_percent
    )

    labelled_members = _with_component(members, components)
    mixed_buckets = (
        labelled_members.groupBy("bucket")
        .agg(expr("min(group) < max(group) AS mixed"))
        .filter("mixed")
    )
    unresolved_nodes = lookup_join(
        members, mixed_buckets, ["bucket"], ["node"], "left_semi"
    )
    unresolved_nodes = _with_component(
        unresolved_nodes.select("node").distinct(), components
    )
    unresolved_sets = store(
        sets.join(unresolved_nodes.hint("shuffle_hash"), "node"), "unsettled"
    )
    if unresolved_sets.isEmpty():
        return components
    return _verify_and_merge(
        components, _remaining_edges(unresolved_sets, min_percent), sets, min_percent
    )


def _component_representatives(
    documents: DataFrame,
    shingle_words: int,
    min_percent: int,
    bands: int,
    band_rows: int,
) -> DataFrame:
    """Return each distinct `document`, its set `size` and its component's representative, `first`."""
    if min(shingle_words, bands, band_rows) < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "Shingles and bands need a positive size, and the threshold is a percent."
        )
    texts = documents.select(document_key(), sanitized_text().alias("text"))
    signatures = store(
        _compute_signatures(texts, shingle_words, bands, band_rows), "signatures"
    )
    distinct_sets = (
        signatures.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("document").alias("document"), any_value("buckets").alias("buckets"))
    )
    nodes = store(
        distinct_sets.withColumn("node", monotonically_increasing_id()), "nodes"
    )

    labelled_nodes = _with_component(
        nodes, _find_components(texts, nodes, shingle_words, min_percent)
    )
    representatives = labelled_nodes.groupBy("group").agg(
        F.min("document").alias("first")
    )
    digest_representatives = lookup_join(
        labelled_nodes, representatives, ["group"], ["node"]
    ).select("digest", "first")
    distinct_documents = signatures.select("document", "size", "digest").distinct()
    return lookup_join(
        distinct_documents, digest_representatives, ["digest"], ["document"], "left"
    ).select("document", "size", coalesce("first", "document").alias("first"))


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    bands: int = 64,
    band_rows: int = 8,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` and `kept` flag.

    Documents are connected if their shingle sets have a Jaccard similarity of at least `min_percent`.
    `component_id` is the minimum doc_id in the connected component, and that document is kept.

    Null or blank texts have no shingles and never match; long texts are not truncated.
    Duplicate rows produce one result, a null doc_id sorts first, other columns are ignored, and empty
    input returns no rows. Lower thresholds need fewer `band_rows` to maintain the same recall.
    """
    return _component_representatives(
        documents, shingle_words, min_percent, bands, band_rows
    ).selectExpr(
        "document.doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "document = first AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    bands: int = 64,
    band_rows: int = 8,
) -> DataFrame:
    """Return one row, with all its columns, for each document that `group_near_duplicates` keeps."""
    components = _component_representatives(
        documents, shingle_words, min_percent, bands, band_rows
    )
    representatives = (
        components.filter("document = first").select("document").hint("shuffle_hash")
    )
    packed = documents.select(document_key(), struct("*").alias("row"))
    return (
        packed.join(representatives, "document")
        .dropDuplicates(["document"])
        .select("row.*")
    )
