"""Test column functions on edge cases. The malformed values are synthetic."""

import random
import re
import sys
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tenderflow.functions import codes, dates, numbers, text
from tenderflow.functions.accents import fold_accents
from tests.made_up import NAN
from tests.support import fold


@pytest.fixture
def evaluate(spark):
    """Provide a helper that applies a column function to a list of values."""

    def apply(column_fn, values):
        df = spark.createDataFrame(pa.table({"value": list(values)}))
        return (
            df.select(column_fn(col("value")).alias("result"))
            .toArrow()["result"]
            .to_pylist()
        )

    return apply


@pytest.fixture
def check(evaluate):
    """Provide a helper that checks a column function against an {input: expected} mapping."""

    def assert_maps(column_fn, cases):
        assert dict(zip(cases, evaluate(column_fn, cases))) == cases

    return assert_maps


def every_character_in_chunks(size: int = 200) -> list[str]:
    characters = [
        chr(codepoint)
        for codepoint in range(sys.maxunicode + 1)
        if not 0xD800 <= codepoint < 0xE000
    ]
    random.Random(1).shuffle(characters)
    return [
        "".join(characters[start : start + size])
        for start in range(0, len(characters), size)
    ]


def test_fold_accents_matches_nfkd_for_every_character(spark):
    chunks_df = spark.createDataFrame(
        pa.table({"text": every_character_in_chunks()})
    ).repartition(8)
    folded_rows = chunks_df.select(
        "text", fold_accents(col("text")).alias("folded")
    ).collect()
    assert all(result == fold(chunk) for chunk, result in folded_rows)


def test_fold_accents_applies_no_extra_normalization(check):
    check(fold_accents, {None: "", "": "", " <B>É</B> ": " <B>E</B> ", "ﬁ": "fi"})
    check(fold_accents, {"œ ﬁ ² ½\xa0…": "œ fi 2 1⁄2 ..."})
    check(fold_accents, {"e\N{COMBINING ACUTE ACCENT}\nté": "e\nte"})


def test_normalize_whitespace_matches_python_split(evaluate):
    chunks = [*every_character_in_chunks(), " ", "  ", "a \t", "\ta  b \xa0c d"]
    assert evaluate(text.normalize_whitespace, chunks) == [
        " ".join(c.split()) for c in chunks
    ]


def test_tags_are_stripped_before_whitespace_is_normalized(evaluate):
    rng = random.Random(2)
    texts = ["".join(rng.choices("<<>> \na&", k=rng.randrange(12))) for _ in range(500)]
    expected = [
        " ".join(re.sub("<[^>]+>", " ", raw_text).split()) for raw_text in texts
    ]
    assert evaluate(text.clean_description, [None, *texts]) == [None, *expected]


def test_label_and_name_normalization(check):
    check(
        text.label_key, {None: "", "\xa0MARCHÉ  Subséquent\t\x1f": "marche  subsequent"}
    )
    check(text.name_key, {None: "", "Saint-Étienne (2ᵉ)": "saintetienne2e", "Œ!": ""})
    check(
        text.capitalize,
        {"": "", "deux MOTS": "Deux mots", "œuvre": "Œuvre", "1er": "1er"},
    )


def test_tokenization_and_bigrams(check):
    check(text.words, {None: [], "L'ÉTÉ du lot2bis, été": ["ete", "lot", "bis", "ete"]})
    check(
        lambda value: text.word_bigrams(text.words(value)),
        {"": [], "seul": [], "aaa bbb ccc": ["aaa bbb", "bbb ccc"]},
    )


def test_keyword_validity(check):
    check(
        text.is_valid_keyword,
        {None: None, "": True, "^a|b$": True, "*a": False, "[a": False},
    )


def test_coerce_numeric_accepts_only_finite_decimals(check):
    valid = {"+3": 3, ".5": 0.5, "5.": 5, " 1.2e+04 ": 12000, "-0.5E-1": -0.05}
    invalid = [None, "", ".", "12,5", "12 500", "12d", "0x1p3", "NaN", "inf", "1e999"]
    invalid += ["5\n", "٣"]
    check(numbers.coerce_numeric, valid | dict.fromkeys(invalid))
    check(numbers.coerce_numeric, {NAN: None, 1e300: 1e300})
    check(numbers.coerce_numeric, {7: 7.0})


def test_amount_bounds_are_inclusive(check):
    check(
        numbers.repair_amount,
        {0.99: None, 1.0: 1.0, 1e9: 1e9, 1e9 + 1: None, NAN: None},
    )
    check(numbers.is_out_of_range, {0.99: True, 1.0: False, 1e9 + 1: True, NAN: None})


def test_expiry_window_excludes_zero_and_includes_twelve(check):
    check(
        numbers.is_expiring,
        {0.0: False, 0.1: True, 12.0: True, 12.1: False, NAN: False},
    )
    check(numbers.is_expiring, {" 6 ": True, "13": False, "6d": None})


def test_repair_dates_nulls_malformed_and_placeholder_dates(check):
    valid = {
        "2024-02-29 08:30": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31x": date.max,
    }
    invalid = ["", "2024-02-30", "2024-05", "2024-5-1", " 2024-05-01", "0000-01-01"]
    invalid.append("1970-01-01 00:00")
    check(dates.repair_dates, valid | dict.fromkeys(invalid))
    check(
        dates.repair_dates,
        {date(1899, 12, 31): None, date(1900, 1, 2): date(1900, 1, 2)},
    )
    check(dates.parse_date, {"1899-12-31": date(1899, 12, 31)})


def test_end_date_truncates_months_and_is_null_for_invalid_durations(check):
    cases = {1.9: date(2024, 2, 29), 0.0: date(2024, 1, 31)}
    cases |= dict.fromkeys([-1.0, 1200.5, 1e12, NAN])
    check(lambda months: dates.end_date(lit(date(2024, 1, 31)), months), cases)


def test_cpv_and_activity_code_parsing(check):
    check(codes.cpv_division, {"03": "03", "9": None, " 90": None, "٩٠": None})
    check(codes.cpv_class, {"90910000-9": "9091", "909x": None})
    check(codes.cpv_code, {"90910000-9": "90910000", "9091000": None})
    check(codes.activity_code, {"81.21z": "8121Z", None: None})
