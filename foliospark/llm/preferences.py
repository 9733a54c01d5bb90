"""Formatting of preference pairs for training: a shared prompt and two loss-masked completions.

Uses only built-in Spark expressions. Typical pairs shuffle their turns once. Oversized pairs first
have their turns numbered across tasks and are then split into parts of bounded size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliospark.llm.frames import or_empty
from foliospark.operators.joins import lookup_join
from foliospark.operators.numbering import add_group_row_number
from foliospark.sources.scratch import materialize

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: opening + role + separator + text + closing. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 4_096,
) -> DataFrame:
    """Build one row per `conv_id` from two tables of turns (`conv_id`, `turn`, `role`, `text`).

    The longest common prefix of turns, compared by role and text, is rendered as `prompt`, with its
    turn count in `prompt_turns`. The remaining turns are rendered as `chosen` and `rejected`.
    `chosen_mask` and `rejected_mask` list the spans to train on: the text and closing of each turn
    by the trained role, as zero-based, end-exclusive character offsets into the completion. The
    prompt is never trained on. `usable` is true if both completions have at least one span.

    A pair with more than `turns_per_part` turns on either side is split into multiple rows, indexed
    by a zero-based `part`. Concatenating the parts gives the full prompt and completions. Each part
    has its own masks.

    Turns are sorted by `turn` (nulls last), role and text, then compared by position. Duplicate
    rows are removed. Null texts are treated as empty, null roles default to the template's
    `missing_role`, and turns with a null `conv_id` are dropped. Identical conversations produce
    empty completions, and a missing side produces an empty prompt. Texts are never truncated or
    escaped. Other columns are ignored. Empty input produces empty output.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")
    turns = _turns(chosen, "chosen", template).union(
        _turns(rejected, "rejected", template)
    )
    turn_window = Window.partitionBy("conv_id", "part", "side").orderBy(*_turn_order())
    turn_length = F.length(_render_turn(F.struct("role", "text"), template))
    end_offset = F.sum(turn_length).over(
        turn_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    turn = F.struct(
        F.row_number().over(turn_window).alias("place"),
        end_offset.alias("end"),
        "role",
        "text",
    )
    prefix_length = _common_prefix_length(
        F.col("chosen_turns"), F.col("rejected_turns")
    )
    pairs = (
        _assign_parts(turns, turns_per_part)
        .repartition("conv_id", "part")
        .distinct()
        .select("conv_id", "part", "forked", "side", turn.alias("turn"))
        .groupBy("conv_id", "part", "forked")
        .agg(*[_collect_turns(side).alias(f"{side}_turns") for side in SIDES])
        .withColumn("shared", F.when(F.col("forked"), 0).otherwise(prefix_length))
    )

    num_prompt_turns = F.col("shared")
    prompt_length = F.coalesce(
        F.get("chosen_turns", num_prompt_turns - 1)["end"], F.lit(0)
    )
    completions = {
        side: F.slice(f"{side}_turns", num_prompt_turns + 1, F.size(f"{side}_turns"))
        for side in SIDES
    }
    formatted = pairs.select(
        "conv_id",
        "part",
        num_prompt_turns.alias("prompt_turns"),
        _render_turns(F.slice("chosen_turns", 1, num_prompt_turns), template).alias(
            "prompt"
        ),
        *[
            _render_turns(completion, template).alias(side)
            for side, completion in completions.items()
        ],
        *[
            _mask(completions[side], prompt_length, template).alias(f"{side}_mask")
            for side in SIDES
        ],
    )
    return formatted.withColumn(
        "usable", (F.size("chosen_mask") > 0) & (F.size("rejected_mask") > 0)
    )


def _turns(conversations: DataFrame, side: str, template: ChatTemplate) -> DataFrame:
    return conversations.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.lit(side).alias("side"),
        "turn",
        F.coalesce("role", F.lit(template.missing_role)).alias("role"),
        or_empty("text").alias("text"),
    )


def _turn_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.asc("role"), F.asc("text")]


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each turn's `part` and a `forked` flag, true if the sides diverged in an earlier part."""
    single_part_columns = {"part": F.lit(0).cast("long"), "forked": F.lit(False)}
    long_pairs = materialize(
        turns.groupBy("conv_id").count().filter(F.col("count") > turns_per_part)
    )
    if long_pairs.isEmpty():
        return turns.withColumns(single_part_columns)

    turns_with_counts = lookup_join(
        turns, long_pairs, "conv_id", row_id=["turn", "text"]
    )
    short_pair_turns = turns_with_counts.filter("count IS NULL").select(turns.columns)
    long_pair_turns = (
        turns_with_counts.filter("count IS NOT NULL").select(turns.columns).distinct()
    )
    numbered_turns = add_group_row_number(
        long_pair_turns, ["conv_id", "side"], _turn_order(), "place"
    )
    numbered_turns = numbered_turns.withColumn(
        "part", F.expr(f"(place - 1) div {turns_per_part}")
    )
    first_divergent_parts = (
        numbered_turns.groupBy("conv_id", "part", "place", "role", "text")
        .count()
        .filter(F.col("count") < len(SIDES))
        .groupBy("conv_id")
        .agg(F.min("part").alias("fork"))
    )
    split_turns = lookup_join(
        numbered_turns, materialize(first_divergent_parts), "conv_id", row_id="place"
    ).selectExpr(*turns.columns, "part", "coalesce(part > fork, false) AS forked")
    return short_pair_turns.withColumns(single_part_columns).union(split_turns)


def _collect_turns(side: str) -> Column:
    return F.sort_array(F.collect_list(F.when(F.col("side") == side, F.col("turn"))))


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Count the leading turns with matching role and text, up to the shorter side's length."""
    matches = F.zip_with(
        left,
        right,
        lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]),
    )
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    header = F.concat(F.lit(template.opening), turn["role"], F.lit(template.separator))
    return F.concat(header, turn["text"], F.lit(template.closing))


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    return F.array_join(
        F.transform(turns, lambda turn: _render_turn(turn, template)), ""
    )


def _mask(turns: Column, prompt_length: Column, template: ChatTemplate) -> Column:
    def build_span(turn: Column) -> Column:
        end = turn["end"] - prompt_length
        start = end - F.length(turn["text"]) - len(template.closing)
        return F.struct(start.alias("start"), end.alias("end"))

    return F.transform(
        F.filter(turns, lambda turn: turn["role"] == template.trained_role), build_span
    )
