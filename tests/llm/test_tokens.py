"""Tests for pre-tokenization, counting, encoding and decoding against reference tokenizers."""

import hashlib
import struct

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tenderflow.errors import InputError
from tenderflow.llm import queries
from tenderflow.llm.arrays import list_array
from tenderflow.llm.bpe import decode, encode, load_ranks, merge_bytes
from tenderflow.llm.perfect_hash import PerfectHash
from tenderflow.llm.splitting import SPLIT_PATTERN, pre_tokenize, words
from tenderflow.llm.token_counts import count_tokens
from tests.llm.made_up import EDGE_CASE_ROWS, documents, in_order, collect_sorted_rows
from tests.support import physical_plan


@pytest.fixture(scope="module")
def ranks(spark):
    return load_ranks(spark, queries.RANKS)


@pytest.fixture(scope="module")
def library_ids(ranks):
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def library_count(tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.TOKENIZER))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text("  ''stremvld1²é!\n　\x85\x1c😀", max_size=12), min_size=1, max_size=8
    )
)
def test_pre_tokenize_matches_split_regex(texts):
    expected = [
        [m.encode() for m in regex.findall(SPLIT_PATTERN, text)] for text in texts
    ]
    assert list_array(*pre_tokenize(pa.array(texts))).to_pylist() == expected


def test_pre_tokenize_matches_tiktoken_across_code_points(ranks, library_ids):
    texts = [f"{chr(code)}'s" for code in range(0x20000) if not 0xD800 <= code < 0xE000]
    pre_tokens = list_array(*pre_tokenize(pa.array(texts))).to_pylist()
    is_contraction = [library_ids(text)[-1] == ranks[b"'s"] for text in texts]
    false_positives = [
        t
        for t, s, c in zip(texts, pre_tokens, is_contraction)
        if s[-1] == b"'s" and not c
    ]
    false_negatives = [
        t for t, s, c in zip(texts, pre_tokens, is_contraction) if s[-1] != b"'s" and c
    ]
    assert (false_positives, false_negatives) == ([], [])


def test_words_are_lowercase_alphanumeric():
    actual = list_array(*words(pa.array(["L’ÉTÉ—2024!", "", "x"]))).to_pylist()
    assert actual == [[b"l", "été".encode(), b"2024"], [], [b"x"]]


def test_perfect_hash_is_minimal_and_rejects_unknown_keys(ranks):
    table = PerfectHash.of(ranks)
    assert len(table.keys) == len(set(table.keys.to_pylist())) == len(ranks)
    assert table.lookup(pa.array(list(ranks))).tolist() == list(ranks.values())
    assert np.all(
        table.lookup(pa.array([token + b"\xff\xfe" for token in ranks])) == -1
    )


def test_merges_apply_by_rank_then_left_to_right():
    ranks = {b"a": 0, b"b": 1, b"ab": 2, b"aa": 3}
    assert merge_bytes(ranks, b"aab") == (0, 2)
    assert merge_bytes(ranks, b"aaa") == (3, 0)


@pytest.mark.parametrize("max_common", [0, 50, 500_000])
def test_edge_case_token_counts_are_independent_of_broadcast_size(
    spark, no_broadcast, library_count, max_common
):
    counts_df = count_tokens(
        documents(spark, EDGE_CASE_ROWS), queries.TOKENIZER, max_common=max_common
    )
    expected = [
        (i, len((text or "").encode()), library_count(text))
        for i, text in EDGE_CASE_ROWS
    ]
    assert collect_sorted_rows(counts_df, "*") == in_order(expected)


def test_sample_token_counts_match_reference_tokenizer(
    spark, sample_dir, sample_texts, library_count
):
    counts = {i: library_count(text) for i, text in sample_texts.items()}
    expected = [
        (i, len(sample_texts[i].encode()), n, n > 1024) for i, n in counts.items()
    ]
    assert collect_sorted_rows(
        queries.token_counts(spark, str(sample_dir)), "*"
    ) == in_order(expected)


def test_rejects_normalizing_or_missing_tokenizer(spark):
    for name in ("word_bpe_49k.json", "absent.json"):
        with pytest.raises(InputError):
            count_tokens(documents(spark, []), name)


def test_edge_case_encoding_matches_tiktoken_and_round_trips(spark, ranks, library_ids):
    result_df = decode(encode(documents(spark, EDGE_CASE_ROWS), ranks), ranks)
    expected = [
        (i, library_ids(text), (text or "").encode(), "extra")
        for i, text in EDGE_CASE_ROWS
    ]
    assert collect_sorted_rows(
        result_df, "doc_id", "ids", "decoded", "row"
    ) == in_order(expected)
    assert "Exchange" not in physical_plan(result_df)


def test_unknown_token_ids_decode_to_null(spark, ranks):
    id_lists = [[ranks[b"a"]], [], None, [None], [-1], [10**6]]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "n int, ids array<int>"
    ).coalesce(1)
    decoded = [
        value
        for _, value in collect_sorted_rows(decode(encoded_df, ranks), "n", "decoded")
    ]
    assert decoded == [b"a", b"", None, None, None, None]


def test_bpe_round_trip_on_sample(spark, sample_dir, sample_texts, library_ids):
    def build_expected_row(doc_id, text):
        ids = library_ids(text)
        payloads = (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    result = collect_sorted_rows(queries.bpe_round_trip(spark, str(sample_dir)), "*")
    assert result == in_order(build_expected_row(*row) for row in sample_texts.items())


def test_empty_input_returns_no_rows(spark, ranks):
    assert count_tokens(documents(spark, []), queries.TOKENIZER).count() == 0
    assert decode(encode(documents(spark, []), ranks), ranks).collect() == []
