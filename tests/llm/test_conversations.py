"""Tests for conversation repair. All chat turns are synthetic."""

import re
import tracemalloc
from itertools import product
from random import Random

import pytest

from tests.llm.corpus import physical_plan
from tests.llm.plain_repair import find_min_cost_repair, expected_summaries
from tests.support import assert_same_rows, values
from zonecover.llm.conversation_grammar import END, START, Costs, build_steps_by_symbol
from zonecover.llm.conversations import (
    repair_conversations,
    repaired_turns,
    summarize_repairs,
)
from zonecover.llm.hirschberg import cheapest_way

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
CHEAP_INSERTIONS = Costs(rerole=2, delete=3, insert=1, truncated=1)
ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}


def random_turns(seed: int, turn_counts: dict[int | None, int]) -> list[tuple]:
    rng = Random(seed)
    roles = [*["user", "assistant"] * 4, "system", "agent", "User", "", None]

    def random_text() -> str | None:
        if rng.random() < 0.15:
            return rng.choice([None, "", " \t\v\f\r\n", " ", "Again.", "é" * 100_000])
        return (
            f"Line {rng.randrange(500)}{rng.choice(['.', '!', '? ', '.\v', '.\0', ''])}"
        )

    return [
        (
            conv_id,
            rng.choice([None, *range(-2, 2 * n)]),
            rng.choice(roles),
            random_text(),
        )
        for conv_id, n in turn_counts.items()
        for _ in range(n)
    ]


@pytest.mark.parametrize("costs", [Costs(), CHEAP_INSERTIONS, Costs(1, 1, 1, 0)])
def test_short_conversations_get_min_cost_repair_with_lexicographic_tie_break(costs):
    steps = build_steps_by_symbol(costs)
    for symbols in (
        symbols for n in range(5) for symbols in product("suaoxU", repeat=n)
    ):
        messages = [
            (
                ROLES[symbol.lower()],
                "" if symbol == "x" else f"{index}{'.' * symbol.islower()}",
            )
            for index, symbol in enumerate(symbols)
        ]
        path = list(
            cheapest_way([steps[symbol] for symbol in (*symbols, END)], START, START)
        )
        actual = sum(edge.cost for edge in path), "".join(edge.label for edge in path)
        assert actual == find_min_cost_repair(messages, costs)[:2]


def test_path_search_does_not_store_backpointer_table():
    steps = build_steps_by_symbol(Costs())
    step_sequence = [
        steps[symbol] for symbol in (*Random(0).choices("uaxU", k=2000), END)
    ]
    tracemalloc.start()
    path_length = sum(1 for _ in cheapest_way(step_sequence, START, START))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert path_length == len(step_sequence) and peak_bytes < 30_000


@pytest.mark.parametrize(
    "costs, block_rows", [(Costs(), 256), (Costs(), 8), (CHEAP_INSERTIONS, 4)]
)
def test_repairs_match_reference_at_any_block_size(spark, costs, block_rows):
    rows = random_turns(
        0, {None: 6, -1: 60, **{conv_id: 1 + conv_id % 12 for conv_id in range(48)}}
    )
    rows += [(99, 1, "user", "Hello?")] * 30
    edits_df = repair_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA), costs, block_rows
    )
    assert_same_rows(summarize_repairs(edits_df), expected_summaries(rows, costs))


def test_summarizes_conversation_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    rows = random_turns(1, {None: 9, 1: 30}) + [(1, None, None, None)] * 5
    edits_df = repair_conversations(session.createDataFrame(rows, TURNS_SCHEMA))
    assert_same_rows(summarize_repairs(edits_df), expected_summaries(rows))


def test_edits_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 3, "assistant", "Hello!"),
        (1, 4, "user", " "),
        (1, 5, "user", "What is"),
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr(
        "*", "1 key", "2 edit", "3 count"
    )
    edits_df = repair_conversations(turns_df, CHEAP_INSERTIONS._replace(rerole=9))
    assert [
        row[1:]
        for row in values(edits_df, "place", "turn", "fault", "gap", "edit", "cost")
    ] == [
        (0, None, 0, "K", 0),
        (None, None, 0, "I", 1),
        (3, None, 2, "K", 0),
        (4, "blank", 0, "D", 3),
        (5, "truncated", 0, "K", 1),
        (None, None, 0, "I", 1),
    ]
    assert values(repaired_turns(edits_df), "turn", "role", "text") == [
        (0, "system", "Be brief."),
        (1, "user", ""),
        (2, "assistant", "Hello!"),
        (3, "user", "What is"),
        (4, "assistant", ""),
    ]


def test_short_conversations_shuffle_once_and_send_no_text_to_python(spark):
    turns_df = spark.createDataFrame([(1, 0, "user", "Hi.")], TURNS_SCHEMA)
    plan = physical_plan(repair_conversations(turns_df))
    (python_node,) = (line for line in plan.splitlines() if "Python" in line)
    assert plan.count("Exchange hashpartitioning") == 1
    assert re.findall(r"rows#\d+([.\w]*)", python_node) == [".signs"]


def test_handles_empty_input(spark):
    assert summarize_repairs(
        repair_conversations(spark.createDataFrame([], TURNS_SCHEMA))
    ).isEmpty()


@pytest.mark.parametrize("kind, bits, block_rows", [("int", 31, 256), ("long", 63, 2)])
def test_large_turn_gaps_are_exact_or_null_on_overflow(spark, kind, bits, block_rows):
    low, high = -(2**bits), 2**bits - 1
    turn_numbers = [
        (low, high),
        (low, 0),
        (low, 1),
        (low, -1, high),
        (low, 9, high),
        (None, low, low),
    ]
    rows = [
        (n, turn, "user", "Hi.")
        for n, turns in enumerate(turn_numbers)
        for turn in turns
    ]
    turns_df = spark.createDataFrame(
        rows, TURNS_SCHEMA.replace("turn long", f"turn {kind}")
    )
    expected = [
        row | {"gaps": None} if row["gaps"] >= 2**63 else row
        for row in expected_summaries(rows)
    ]
    assert_same_rows(
        summarize_repairs(repair_conversations(turns_df, Costs(), block_rows)), expected
    )
