"""Tests for conversation repair against a reference search over all edit scripts. All messages are synthetic."""

import hashlib
import random
from collections import defaultdict
from itertools import cycle, islice, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, replace

from plantilla.llm.conversations import (
    repair_conversations,
    explode_repaired_turns,
    summarize_repairs,
)
from plantilla.llm.dialogue_grammar import DialogueGrammar
from plantilla.llm.survivors import Transition, SurvivorPaths
from plantilla.operators.skew import ROWS_PER_SPLIT_SETTING
from tests.helpers import assert_same_rows, settings
from tests.llm.dialogues import find_min_cost_repair, expected_repair_summaries

ROLES = ["user", "user", "assistant", "assistant", "system", "tool", "agent", "", None]
TEXTS = [
    "Hi.",
    "Why? \n",
    "Yes!",
    "cut of",
    "é😀.",
    "no.\u00a0",
    "",
    " \t",
    None,
    *(f"Line {n}." for n in range(20)),
]


def conversations(spark, rows):
    colliding_columns = dict.fromkeys(
        ("part", "fault", "border", "place", "count", "id_hash", "audit"), lit("own")
    )
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).withColumns(colliding_columns)


def make_edge_case_conversations() -> list[tuple]:
    rng = random.Random(2)
    sizes = {conv_id: rng.randint(1, 9) for conv_id in [None, *range(120)]} | {500: 60}
    rows = [
        (
            conv_id,
            rng.choice([None, *range(-1, 2 * size)]),
            rng.choice(ROLES),
            rng.choice(TEXTS),
        )
        for conv_id, size in sizes.items()
        for _ in range(size)
    ]
    rows += [(501, turn, "user", f"Again {turn}.") for turn in range(25)] + [
        (502, None, "user", "Same.")
    ] * 20
    return [
        *rows,
        (503, 0, "user", "long " * 200_000 + "." + " " * 100_000),
        (504, None, None, None),
    ]


def test_decode_matches_reference_for_all_short_conversations():
    symbols = [*product("suax", [None, "truncated"]), ("u", "blank")]
    grammar = DialogueGrammar()
    for size in range(5):
        for sequence in product(symbols, repeat=size):
            expected = find_min_cost_repair(
                [(initial, "", fault) for initial, fault in sequence]
            )[1]
            assert (
                "".join(edit.initial for edit in grammar.decode(sequence)) == expected
            )


def test_decode_streams_edits_from_unbounded_input():
    consumed = []
    symbols = (
        consumed.append(initial) or (initial, None) for initial in cycle("uauauua")
    )
    edits = list(islice(DialogueGrammar().decode(symbols), 5_000))
    assert len(consumed) - sum(edit.initial != "I" for edit in edits) < 10


def test_ties_break_lexicographically_regardless_of_path_length():
    paths = SurvivorPaths("start")
    paths.advance([Transition("start", "x", 1, "B"), Transition("start", "y", 1, "A")])
    for _ in range(5_000):
        paths.advance([Transition("x", "x", 0, "A"), Transition("y", "y", 0, "Z")])
    assert list(paths.settled()) == []
    paths.advance([Transition("x", "end", 0, "A"), Transition("y", "end", 0, "Z")])
    assert "".join(paths.settled()) == "A" + "Z" * 5_001


@pytest.mark.parametrize("rows_per_part", ["20000", "3"])
def test_repairs_match_reference_regardless_of_split_size(
    spark, as_on_a_cluster, rows_per_part
):
    rows = make_edge_case_conversations()
    with settings(spark, {ROWS_PER_SPLIT_SETTING: rows_per_part}):
        parts_df = repair_conversations(conversations(spark, rows))
        assert_same_rows(
            summarize_repairs(parts_df).collect(), expected_repair_summaries(rows)
        )
        max_part_rows = parts_df.agg(F.max(length(replace("audit", lit("I"))))).first()[
            0
        ]
    assert max_part_rows == min(int(rows_per_part), 60)


def test_returns_repaired_messages(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi."),
        ("user", "Hi."),
        ("assistant", "Hello."),
        ("user", "Bye?"),
    ]
    rows = [(1, 2 * turn, *message) for turn, message in enumerate(messages)]
    (row,) = repair_conversations(conversations(spark, rows)).collect()
    assert (row.gaps, row.duplicate, row.illegal, row.cost, row.audit) == (
        4,
        1,
        1,
        7,
        "KKDKKI",
    )
    assert list(map(tuple, row.messages)) == [
        *messages[:2],
        *messages[3:],
        ("assistant", ""),
    ]


def test_repaired_turns_are_numbered_consecutively_across_parts(spark, as_on_a_cluster):
    rows = make_edge_case_conversations()
    lines = defaultdict(dict)
    turns = explode_repaired_turns(
        repair_conversations(conversations(spark, rows))
    ).collect()
    for conv_id, turn, role, text in turns:
        lines[conv_id][turn] = f"{role}:{text}"
    assert len(turns) == sum(map(len, lines.values()))
    for conv_id, *_, digest in expected_repair_summaries(rows):
        ordered_lines = (lines[conv_id][turn] for turn in range(len(lines[conv_id])))
        assert hashlib.sha256("\n".join(ordered_lines).encode()).hexdigest() == digest


def test_empty_input_returns_no_rows(spark):
    parts_df = repair_conversations(conversations(spark, []))
    assert (
        summarize_repairs(parts_df).collect()
        == explode_repaired_turns(parts_df).collect()
        == []
    )
