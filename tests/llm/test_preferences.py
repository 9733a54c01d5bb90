import pytest

from foliospark.llm.preferences import ChatTemplate, format_preferences
from tests.expected import get_query_plan
from tests.llm.corpus import table, with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate("<", ":", ">", trained_role="a", missing_role="?")
LONG_TEXT = "é" * 1_000_000

# Synthetic conversations. Each case is (chosen, rejected, number of turns in the common prefix).
CASES = {
    "last reply differs": ("u=Hi a=Yes u=😀 a=Good", "u=Hi a=Yes u=😀 a=Bad", 3),
    "agreeing again does not count": ("u=Hi a=X u=So a=Z", "u=Hi a=Y u=So a=Z", 1),
    "only the role differs": ("u=Hi a=X", "u=Hi u=X", 1),
    "nothing shared": ("u=A a=B", "u=C a=B", 0),
    "one continues the other": ("u=Hi a=X u=More a=Y", "u=Hi a=X", 2),
    "equal": ("u=Hi a=X", "u=Hi a=X", 2),
    "one side missing": ("", "u=Hi a=X", 0),
    "empty reply": ("u=Hi a=", "u=Hi a=X", 1),
    "very long": (f"u={LONG_TEXT} a={LONG_TEXT}1", f"u={LONG_TEXT} a={LONG_TEXT}2", 1),
}


def parse_turns(conversation: str) -> list[list[str]]:
    return [turn.split("=") for turn in conversation.split()]


def render_expected_turns(turns) -> str:
    return "".join(f"<{role}:{text}>" for role, text in turns)


@pytest.fixture(scope="module")
def conversations(spark):
    def make_turns_df(side_index: int):
        rows = [
            (conv_id, position * (side_index + 1), *turn)
            for conv_id, case in enumerate(CASES.values())
            for position, turn in enumerate(parse_turns(case[side_index]))
        ]
        return with_conflicting_columns(
            table(spark, rows, SCHEMA), "side shared prompt chosen"
        )

    return make_turns_df(0), make_turns_df(1)


@pytest.fixture(scope="module")
def formatted(conversations):
    rows = format_preferences(*conversations, TEMPLATE).orderBy("conv_id").collect()
    return dict(zip(CASES, rows, strict=True))


@pytest.mark.parametrize("name", CASES)
def test_prompt_completions_and_masks(formatted, name):
    row, (*sides, prefix_length) = formatted[name], CASES[name]
    assert (row.prompt_turns, row.prompt) == (
        prefix_length,
        render_expected_turns(parse_turns(sides[0])[:prefix_length]),
    )
    for column, side in zip(("chosen", "rejected"), sides):
        completion_turns = parse_turns(side)[prefix_length:]
        assert row[column] == render_expected_turns(completion_turns)
        target_texts = [row[column][start:end] for start, end in row[f"{column}_mask"]]
        assert target_texts == [
            f"{text}>" for role, text in completion_turns if role == "a"
        ]
    assert row.usable == bool(row.chosen_mask and row.rejected_mask)


@pytest.mark.parametrize("turns_per_part", [1, 3])
def test_parts_respect_turn_limit_and_concatenate_to_full_pair(
    conversations, formatted, turns_per_part
):
    duplicated_dfs = [df.union(df) for df in conversations]
    rows = sorted(
        format_preferences(*duplicated_dfs, TEMPLATE, turns_per_part).collect()
    )
    for conv_id, full_pair in enumerate(formatted.values()):
        parts = [row for row in rows if row.conv_id == conv_id]
        assert [row.part for row in parts] == list(range(len(parts)))
        assert sum(row.prompt_turns for row in parts) == full_pair.prompt_turns
        for column in ("prompt", "chosen", "rejected"):
            assert "".join(row[column] for row in parts) == full_pair[column]
        for side in ("chosen", "rejected"):
            target_texts = [
                row[side][slice(*span)] for row in parts for span in row[f"{side}_mask"]
            ]
            assert target_texts == [
                full_pair[side][slice(*span)] for span in full_pair[f"{side}_mask"]
            ]
            assert all(
                (row.prompt + row[side]).count("<") <= turns_per_part for row in parts
            )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    shared_rows = [
        (1, 0, "u", "b"),
        (1, 0, "u", "a"),
        (1, 0, "u", "a"),
        (None, 0, "u", "lost"),
    ]
    chosen = table(
        spark, [*shared_rows, (1, 1, None, None), (1, None, "a", "last")], SCHEMA
    )
    rejected = table(spark, [*shared_rows, (1, 1, None, ""), (1, 2, "a", None)], SCHEMA)
    (row,) = format_preferences(chosen, rejected, TEMPLATE).collect()
    assert (row.prompt, row.chosen, row.rejected) == (
        "<u:a><u:b><?:>",
        "<a:last>",
        "<a:>",
    )


def test_empty_input_returns_no_rows_with_one_shuffle_and_no_python_udfs(spark):
    pairs = format_preferences(table(spark, [], SCHEMA), table(spark, [], SCHEMA))
    plan = get_query_plan(pairs)
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    assert pairs.count() == 0
