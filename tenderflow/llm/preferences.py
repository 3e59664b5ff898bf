"""Format preference pairs for training using only built-in Spark SQL functions.

A pair is a chosen and a rejected conversation, each an array of turns with a `role` and a `text`.
Their common prefix becomes the prompt, and the remaining turns of each become its completion. A
character-level loss mask restricts training to the assistant's responses.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    get,
    isnull,
    length,
    lit,
    repeat,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zip_with,
)


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as opening, role, separator, text and closing. The default is ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def header(self, role: Column) -> Column:
        """Return the role header that precedes a turn's text."""
        return concat(lit(self.opening), role, lit(self.separator))

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        parts = transform(
            turns,
            lambda turn: concat(self.header(turn.role), turn.text, lit(self.closing)),
        )
        return array_join(parts, "")

    def mask(self, turns: Column) -> Column:
        """Return the character-level loss mask for the output of `render`.

        The mask is 1 for the trained role's text and closing markers, and 0 elsewhere.
        """

        def mask_turn(turn: Column) -> Column:
            flag = when(turn.role == self.trained_role, "1").otherwise("0")
            header_mask = repeat(lit("0"), length(self.header(turn.role)))
            return concat(
                header_mask, repeat(flag, length(turn.text) + len(self.closing))
            )

        return array_join(transform(turns, mask_turn), "")

    def is_forged(self, turn: Column) -> Column:
        """Check whether a turn contains a template marker, which could inject extra turns."""
        content = concat(turn.role, turn.text)
        has_marker = lit(False)
        for marker in filter(None, (self.opening.strip(), self.closing.strip())):
            has_marker |= content.contains(marker)
        return has_marker


CHAT_ML = ChatTemplate()


def collect_turns(turns: DataFrame) -> DataFrame:
    """Aggregate (`turn`, `role`, `text`) rows into one ordered `turns` array per `conv_id`.

    Rows are deduplicated before the shuffle. Ties on turn number are broken by role and text, and
    null turn numbers sort last. Rows with a null conv_id belong to no conversation and are dropped.
    """
    ordered = sort_array(collect_set(struct(isnull("turn"), "turn", "role", "text")))
    messages = transform(
        ordered, lambda t: struct(t.role.alias("role"), t.text.alias("text"))
    )
    return (
        turns.filter(col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(messages.alias("turns"))
    )


def _clean_null_turns(side: str, template: ChatTemplate) -> Column:
    def fill_nulls(turn: Column) -> Column:
        role = coalesce(turn.role, lit(template.missing_role))
        return struct(role.alias("role"), coalesce(turn.text, lit("")).alias("text"))

    return transform(coalesce(array_compact(side), array()), fill_nulls).alias(side)


def _common_prefix_length(chosen: Column, rejected: Column) -> Column:
    """Return the length of the longest common prefix of two arrays."""
    matches = zip_with(chosen, rejected, lambda left, right: left.eqNullSafe(right))
    return (array_position(array_append(matches, False), False) - 1).cast("int")


def format_preferences(pairs: DataFrame, template: ChatTemplate = CHAT_ML) -> DataFrame:
    """Render each row's `chosen` and `rejected` turns without truncation or a shuffle.

    Replaces both columns with their completions and adds `n_prompt_turns`, `prompt`, `chosen_mask`,
    `rejected_mask` and `status`, overwriting existing columns with those names. Prompt plus
    completion is always the full conversation. If both completions start with the trained role, its
    header moves to the end of the prompt, matching the generation prompt used at inference time.

    All rows are kept, including duplicates. `status` is "ok" or the reason a pair is unusable for
    training: "identical", "no_answer" (a completion lacks the trained role) or "forged_marker".
    Null conversations and texts are treated as empty, null turns are skipped, and null roles
    default to `missing_role`.
    """
    sides = ("chosen", "rejected")
    chosen = col("chosen")
    rejected = col("rejected")
    prefix_length = col("common")
    split_pairs = (
        pairs.select(
            struct("*").alias("row"), *(_clean_null_turns(s, template) for s in sides)
        )
        .withColumn("common", _common_prefix_length(chosen, rejected))
        .withColumn("shared", F.slice(chosen, 1, prefix_length))
        .withColumns(
            {side: F.slice(side, prefix_length + 1, size(side)) for side in sides}
        )
    )

    def is_answer(turn: Column) -> Column:
        return turn.role == template.trained_role

    both_start_with_answer = is_answer(get(chosen, 0)) & is_answer(get(rejected, 0))
    gen_prompt = when(
        both_start_with_answer, template.header(lit(template.trained_role))
    ).otherwise("")
    status = (
        when(chosen == rejected, "identical")
        .when(~exists(chosen, is_answer) | ~exists(rejected, is_answer), "no_answer")
        .when(
            exists(concat("shared", chosen, rejected), template.is_forged),
            "forged_marker",
        )
        .otherwise("ok")
    )
    outputs = {
        "n_prompt_turns": prefix_length,
        "prompt": concat(template.render(col("shared")), gen_prompt),
        **{s: substr(template.render(col(s)), length(gen_prompt) + 1) for s in sides},
        **{
            f"{s}_mask": substr(template.mask(col(s)), length(gen_prompt) + 1)
            for s in sides
        },
        "status": status,
    }
    passthrough = [
        col("row")[n].alias(n) for n in pairs.columns if n.lower() not in outputs
    ]
    return split_pairs.select(
        *passthrough, *(value.alias(name) for name, value in outputs.items())
    )
