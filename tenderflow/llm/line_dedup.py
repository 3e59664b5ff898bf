"""Deduplicate repeated runs of lines, using only DataFrame operations.

Each distinct line gets an id, and documents become sequences of ids. A unique line can't be part of
a repeat, so only the segments between unique lines enter the suffix array. Suffixes in the same
longest-common-prefix (LCP) interval start with the same run of lines: the first occurrence is kept
and the others are deleted. Overlapping or adjacent deletions are merged into one maximal run.

Texts are shuffled only once, in the final join with the ranges to delete.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tenderflow.llm.corpus import join_document_results, document_key, let, store
from tenderflow.llm.suffix_array import (
    with_interval_starts,
    rank_suffixes,
    build_suffix_array,
)
from tenderflow.operators.joins import lookup_join

_POSITION_KEY = ["document", "pos"]


def _line_order_window() -> WindowSpec:
    return Window.partitionBy("document").orderBy("pos")


def _hashed_lines(documents: DataFrame) -> DataFrame:
    """Return each non-blank line's `pos` (skipping blanks), `line` number, size and 128-bit hash."""

    def hash_line(line: Column, line_number: Column) -> Column:
        line_struct = struct(
            line_number.alias("line"),
            octet_length(line).alias("n_bytes"),
            xxhash64(line).alias("high"),
            xxhash64(lit(1), line).alias("low"),
        )
        return when(line.rlike(r"\S"), line_struct)

    lines = array_compact(transform(split("text", "\n"), hash_line))
    exploded = documents.select(document_key(), "text").select(
        "document", posexplode(lines)
    )
    return exploded.select(*_POSITION_KEY, "col.*")


def _suffixes(lines: DataFrame, min_lines: int) -> DataFrame:
    """Return the suffixes of repeated-line segments and where their first `min_lines` lines end."""
    duplicate_hashes = (
        lines.groupBy("high", "low").count().filter("count > 1").drop("count")
    )
    line_ids = store(
        duplicate_hashes.withColumn("symbol", monotonically_increasing_id()), "line-ids"
    )
    repeated_lines = lookup_join(lines, line_ids, ["high", "low"], _POSITION_KEY).drop(
        "high", "low"
    )
    segment_window = Window.partitionBy("document", "stretch")
    return (
        repeated_lines.repartition("document")
        .distinct()
        .withColumn("stretch", col("pos") - row_number().over(_line_order_window()))
        .withColumn("last_line", lead("line", min_lines - 1).over(_line_order_window()))
        .withColumn("remaining", F.max("pos").over(segment_window) - col("pos") + 1)
        .withColumn("length", count("*").over(segment_window))
        .drop("stretch")
    )


def _earliest_per_interval(entries: DataFrame, depths: list[int]) -> DataFrame:
    """Map each entry (`ranks`) to `earliest_D`, the first occurrence in its depth-D LCP interval."""
    entries = result = store(with_interval_starts(entries, depths), "intervals")
    for depth in depths:
        key = f"interval_{depth}"
        earliest = entries.groupBy(key).agg(F.min("first").alias(f"earliest_{depth}"))
        result = lookup_join(result, earliest, [key], ["index"])
    return result.select("ranks", *(f"earliest_{depth}" for depth in depths))


def _duplicate_line_ranges(
    ranked_suffixes: DataFrame, min_lines: int, min_line_bytes: int
) -> DataFrame:
    """Return possibly overlapping ranges to delete: `pos` to `last_pos`, `line` to `last_line`."""
    earliest = _earliest_per_interval(
        build_suffix_array(ranked_suffixes), sorted({1, min_lines})
    )
    joined = lookup_join(ranked_suffixes, earliest, ["ranks"], _POSITION_KEY)

    def is_duplicate(depth: int) -> Column:
        return (col("remaining") >= depth) & (
            col(f"earliest_{depth}") < struct(*_POSITION_KEY)
        )

    is_duplicate_run = is_duplicate(min_lines)
    return joined.filter(
        is_duplicate_run | is_duplicate(1) & (col("n_bytes") >= min_line_bytes)
    ).select(
        *_POSITION_KEY,
        "line",
        (col("pos") + when(is_duplicate_run, min_lines - 1).otherwise(0)).alias(
            "last_pos"
        ),
        when(is_duplicate_run, col("last_line"))
        .otherwise(col("line"))
        .alias("last_line"),
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each document's ranges into sorted `runs` of line numbers from `start` to `stop`."""
    preceding_window = _line_order_window().rowsBetween(Window.unboundedPreceding, -1)
    run = struct(F.min("line").alias("start"), (F.max("last_line") + 1).alias("stop"))
    return (
        ranges.withColumn(
            "apart", col("pos") > F.max("last_pos").over(preceding_window) + 1
        )
        .withColumn("number", count_if("apart").over(_line_order_window()))
        .groupBy("document", "number")
        .agg(run.alias("run"))
        .groupBy("document")
        .agg(sort_array(collect_list("run")).alias("runs"))
    )


def _runs_to_delete(
    documents: DataFrame, min_lines: int, min_line_bytes: int
) -> DataFrame:
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1.")
    lines = store(_hashed_lines(documents), "lines")
    ranked_suffixes = rank_suffixes(_suffixes(lines, min_lines))
    return store(
        _merge_ranges(
            _duplicate_line_ranges(ranked_suffixes, min_lines, min_line_bytes)
        ),
        "runs",
    )


def _remaining_text() -> Column:
    """Return `text` with the line ranges in `runs` removed."""
    text, runs = col("text"), col("runs")

    def remove_runs(lines: Column) -> Column:
        starts = array_prepend(runs["stop"], 0)
        stops = array_append(runs["start"], size(lines))
        return flatten(
            zip_with(
                starts,
                stops,
                lambda start, stop: F.slice(lines, start + 1, stop - start),
            )
        )

    return when(runs.isNull(), text).otherwise(
        array_join(let(split(text, "\n"), remove_runs), "\n")
    )


def remove_repeated_lines(
    documents: DataFrame, min_lines: int = 2, min_line_bytes: int = 32
) -> DataFrame:
    """Remove from `text` every run of lines that already occurs earlier in the corpus.

    A run qualifies if it has at least `min_lines` lines, or is one line of at least `min_line_bytes`,
    so a short line such as "Yes." is removed only as part of a longer repeat. Occurrences are
    ordered by doc_id, then line number. Blank lines are not compared, and are removed only between
    two deleted lines. `removed_runs` lists the deleted line ranges (`start` zero-based, `stop`
    exclusive), replacing any existing column of that name.

    All rows are preserved, even if their text becomes empty, and null text stays null. Rows with the
    same doc_id and text count as one document and get the same result. A null doc_id sorts first,
    ties in doc_id are broken by a hash of the text, and empty input returns no rows.
    """
    outputs = {"text": _remaining_text(), "removed_runs": coalesce("runs", array())}
    return join_document_results(
        documents, _runs_to_delete(documents, min_lines, min_line_bytes), outputs
    )


def drop_repeated_lines(
    documents: DataFrame, min_lines: int = 2, min_line_bytes: int = 32
) -> DataFrame:
    """Apply `remove_repeated_lines`, keeping the input columns and dropping rows that become blank.

    An integer `n_chars` column, if present, is recomputed for modified texts.
    """
    is_modified = col("removed_runs") != array()
    packed = documents.select(
        "doc_id", "text", struct("*").dropFields("text").alias("row")
    )
    deduplicated = remove_repeated_lines(packed, min_lines, min_line_bytes).filter(
        ~is_modified | col("text").rlike(r"\S")
    )
    output_cols = {name: col("row")[name] for name in documents.columns} | {
        "text": col("text")
    }
    if dict(documents.dtypes).get("n_chars") in ("int", "bigint"):
        output_cols["n_chars"] = when(is_modified, length("text")).otherwise(
            output_cols["n_chars"]
        )
    return deduplicated.select(
        *(value.alias(name) for name, value in output_cols.items())
    )
