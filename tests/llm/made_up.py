"""Synthetic documents for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba ke li mo nu pra sté vü wo xi ñe dra".split()
TOXIC_WORDS = "Gribbler zonkface SNURGLE!".split()

# Column names the operators use internally, included to test for name collisions.
CONFLICTING_COLUMN_NAMES = """row document pos line rank ranks runs node group size anchor start covered pieces
    common shared a.b Score ids decoded leaks fingerprints removed_runs kept_bytes""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate `n_words` random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def perturb_text(text: str, seed: int, fraction: float) -> str:
    """Replace approximately `fraction` of the words in `text` with random tokens."""
    rng = random.Random(seed)
    words = (
        f"w{rng.random():.9f}" if rng.random() < fraction else w
        for w in text.split(" ")
    )
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n "),
    (4, "one"),
    (5, "It's 42 o'clock,  isn't it?\n\n  Ünï 漢字 😀 　x <|endoftext|> end\x00\x1c "),
    (6, generate_text(6, 80)),
    (6, generate_text(6, 80)),
    (6, generate_text(7, 80)),
    (None, generate_text(8, 80)),
    (-(2**62), generate_text(9, 60_000)),
    (2**62, "ab" * 20_000),
]


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a (doc_id, text) DataFrame, adding a null column and potentially conflicting columns."""
    extra_columns = [lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    return df.select("*", lit(None).cast("string").alias("lang"), *extra_columns)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples in a deterministic order."""
    return in_order(map(tuple, df.select(*columns).collect()))


def in_order(rows) -> list[tuple]:
    return sorted(rows, key=repr)
