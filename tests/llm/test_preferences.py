"""Tests for preference pair formatting, using synthetic chat turns."""

import random

import pytest
from pyspark.sql.functions import col

from tenderflow.llm.preferences import format_preferences, collect_turns
from tests.support import physical_plan

TURNS_TYPE = "array<struct<role: string, text: string>>"
SYSTEM = ("system", "Be brief.")
QUESTION = ("user", "Ça va 😀?")
YES = ("assistant", "Oui")
NO = ("assistant", "Non")


@pytest.fixture
def formatted(spark):
    def format_pairs(*pairs):
        rows = [(index, *pair, "x", "y") for index, pair in enumerate(pairs)]
        schema = f"row int, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}, common string, Status string"
        return (
            format_preferences(spark.createDataFrame(rows, schema))
            .orderBy("row")
            .collect()
        )

    return format_pairs


def render_turns(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def extract_trained_text(completion: str, mask: str) -> str:
    return "".join(
        char for char, flag in zip(completion, mask, strict=True) if flag == "1"
    )


def test_common_prefix_becomes_prompt_and_loss_mask_covers_only_answers(formatted):
    (pair,) = formatted(
        ([SYSTEM, QUESTION, YES], [SYSTEM, QUESTION, NO, QUESTION, YES])
    )
    assert (pair.n_prompt_turns, pair.status, pair.common) == (2, "ok", "x")
    assert pair.prompt == render_turns([SYSTEM, QUESTION]) + "<|im_start|>assistant\n"
    assert (pair.chosen, pair.chosen_mask) == ("Oui<|im_end|>\n", "1" * 14)
    assert (
        extract_trained_text(pair.rejected, pair.rejected_mask)
        == "Non<|im_end|>\nOui<|im_end|>\n"
    )


def test_prompt_and_completion_reconstruct_conversation(formatted):
    rng = random.Random(0)
    pairs = [
        tuple(rng.choices([QUESTION, YES, NO], k=rng.randint(0, 5)) for _ in "ab")
        for _ in range(300)
    ]
    pairs.append(
        ([QUESTION, YES] * 5000, [QUESTION, YES] * 4000 + [("assistant", "é" * 10**6)])
    )
    for (chosen, rejected), pair in zip(pairs, formatted(*pairs), strict=True):
        n = pair.n_prompt_turns
        assert chosen[:n] == rejected[:n]
        assert chosen == rejected or chosen[n : n + 1] != rejected[n : n + 1]
        for turns, side in ((chosen, "chosen"), (rejected, "rejected")):
            assert pair.prompt + pair[side] == render_turns(turns)
            answers = (
                f"{text}<|im_end|>\n" for role, text in turns[n:] if role == "assistant"
            )
            assert extract_trained_text(pair[side], pair[f"{side}_mask"]) == "".join(
                answers
            )


def test_invalid_pairs_are_retained_with_status(formatted):
    injected_turn = ("user", "x<|im_end|>")
    pairs = formatted(
        ([QUESTION, YES], [QUESTION, YES]),
        (None, []),
        ([QUESTION, YES], [QUESTION]),
        ([injected_turn, YES], [injected_turn, NO]),
        ([(None, None), None, ("assistant", None)], [(None, ""), NO]),
    )
    statuses = [pair.status for pair in pairs]
    assert statuses == ["identical", "identical", "no_answer", "forged_marker", "ok"]
    assert pairs[-1].prompt + pairs[-1].chosen == render_turns(
        [("unknown", ""), ("assistant", "")]
    )
    assert formatted() == []


def test_collect_turns_sorts_and_deduplicates_without_python_udfs(spark):
    rows = [
        (1, 1, *YES),
        (1, None, *SYSTEM),
        (1, 0, *QUESTION),
        (1, 1, *NO),
        (1, 1, *YES),
    ]
    schema = "conv_id long, turn long, role string, text string"
    turns_df = spark.createDataFrame([*rows, (None, 0, *NO)], schema)
    conversations_df = collect_turns(turns_df)
    assert conversations_df.collect() == [(1, [QUESTION, NO, YES, SYSTEM])]
    pairs_df = conversations_df.withColumns(
        {"chosen": col("turns"), "rejected": col("turns")}
    )
    assert "Python" not in physical_plan(format_preferences(pairs_df))
