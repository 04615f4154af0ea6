"""Minimum-cost repair of conversation structure, using Viterbi decoding with survivor-path coalescence.

A typical conversation fits in one *part* and needs one shuffle. Longer conversations are split into parts that are
repaired by separate tasks. Each part is first reduced to its transition costs between every pair of states; the same
decoder then runs over those costs to find each part's entry and exit states. The result is independent of the splits.
"""

import hashlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    sha2,
    size,
    struct,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
)

from plantilla.llm.batches import Columns, chunks, map_partitions
from plantilla.llm.corpus import WHITE_SPACE, make_lookup_join, stored_steps
from plantilla.llm.dialogue_grammar import (
    BLANK,
    DUPLICATE,
    END,
    FAULTS,
    START,
    TRUNCATED,
    DialogueGrammar,
)
from plantilla.llm.survivors import Transition, SurvivorPaths
from plantilla.operators.columns import require_columns
from plantilla.operators.joins import join_null_safe
from plantilla.operators.skew import lookup_join, rows_per_split
from plantilla.workspace import materialize

COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}
_SORT_COLUMNS = ("turn", "role", "text")
_PART_KEYS = ["conv_id", "part"]
_METRICS_SCHEMA = ", ".join(f"{name} long" for name in COUNT_COLUMNS) + ", audit string"
_BOUNDARY_SCHEMA = "struct<entry: int, goal: int, turn: long, initial: string>"
_MAX_LONG = 2**63 - 1
_REMEMBERED_PARTS, _REMEMBERED_LENGTH = 10_000, 32


def repair_conversations(
    turns: DataFrame, grammar: DialogueGrammar = DialogueGrammar()
) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text``, returning one row per conversation and ``part``.

    ``messages`` holds the repaired roles and texts: either empty, or an optional system message followed by
    user/assistant pairs. ``audit`` encodes each edit by its initial, with cost ties broken in ASCII order, and ``cost``
    is the total edit cost. Each row is counted under its first matching fault: ``blank`` (whitespace only),
    ``duplicate`` (same role and text as an earlier row) or ``truncated`` (not ending in ``.!?``); the first two are
    always deleted. ``gaps`` counts missing turn numbers and ``illegal`` counts invalid role transitions. A conversation
    with more rows than ``spark.plantilla.skew.rowsPerSplit`` is split into parts, to be combined in ascending order.

    Rows are ordered by turn (nulls first), then role and text. Null roles and texts are treated as empty strings, and
    rows with a null id form one conversation. Texts are never shortened, repeated rows count as duplicates, extra
    columns are ignored, and empty input produces empty output.
    """
    rows = _flag_message_faults(turns)
    max_part_rows = rows_per_split(turns.sparkSession)
    oversized_ids = (
        rows.groupBy("id_hash")
        .count()
        .where(col("count") > max_part_rows)
        .select("id_hash")
    )
    single_part_columns = {
        "part": lit(0).cast("long"),
        "border": lit(None).cast(_BOUNDARY_SCHEMA),
    }
    if n_oversized := oversized_ids.count():
        join = make_lookup_join(n_oversized, ["id_hash"], _SORT_COLUMNS)
        oversized_ids = materialize(oversized_ids, "long_conversations")
        split_rows = _split_into_parts(
            join(rows, oversized_ids, "left_semi"), max_part_rows, grammar
        )
        rows = (
            join(rows, oversized_ids, "left_anti")
            .withColumns(single_part_columns)
            .unionByName(split_rows, allowMissingColumns=True)
        )
    else:
        rows = rows.withColumns(single_part_columns)
    edit_cache = {}

    def repair(key: tuple, part: Iterator[tuple]) -> Iterator[tuple]:
        yield *key, *_repair_part(list(part), grammar, edit_cache)

    rows = _repartition_by_part(
        rows.select(*_PART_KEYS, *_SORT_COLUMNS, "fault", "border")
    )
    schema = f"conv_id long, part long, {_METRICS_SCHEMA}, messages array<struct<role: string, text: string>>"
    return _map_groups(rows, len(_PART_KEYS), repair, schema, "text")


def explode_repaired_turns(parts: DataFrame) -> DataFrame:
    """Explode the output of :func:`repair_conversations` to one row per message, renumbering ``turn`` from 0.

    Only part sizes are shuffled to a single task per conversation. Fully deleted conversations produce no rows.
    """
    parts = materialize(
        parts.select(*_PART_KEYS, "messages", size("messages").alias("size")),
        "repaired",
    )
    turn_offset = F.sum("size").over(
        Window.partitionBy("conv_id").orderBy("part")
    ) - col("size")
    with_offsets = join_null_safe(
        parts, parts.select(*_PART_KEYS, turn_offset.alias("before")), _PART_KEYS
    )
    rows = with_offsets.select(
        "conv_id", "before", posexplode("messages").alias("place", "message")
    )
    return rows.select(
        "conv_id", (col("before") + col("place")).alias("turn"), "message.*"
    )


def summarize_repairs(parts: DataFrame) -> DataFrame:
    """Aggregate :func:`repair_conversations` output into counts, ``audit`` and ``repaired_sha256`` per conversation.

    The digest covers the newline-joined ``role:text`` lines and is computed incrementally, one part at a time.
    """

    def summarize(key: tuple, conversation_parts: Iterator[tuple]) -> Iterator[tuple]:
        totals, audits, digest, separator = (
            [0] * len(COUNT_COLUMNS),
            [],
            hashlib.sha256(),
            b"",
        )
        for _, *counts, audit, lines in conversation_parts:
            totals = [
                min(total + count, _MAX_LONG) for total, count in zip(totals, counts)
            ]
            audits.append(audit)
            if lines:
                digest.update(separator + lines)
                separator = b"\n"
        yield *key, *totals, "".join(audits), digest.hexdigest()

    lines = array_join(
        transform(
            "messages", lambda message: concat_ws(":", message.role, message.text)
        ),
        "\n",
    )
    rows = parts.select(
        *_PART_KEYS, *COUNT_COLUMNS, "audit", lines.cast("binary").alias("lines")
    )
    rows = rows.repartition("conv_id").sortWithinPartitions(*_PART_KEYS)
    return _map_groups(
        rows,
        1,
        summarize,
        f"conv_id long, {_METRICS_SCHEMA}, repaired_sha256 string",
        "lines",
    )


def _flag_message_faults(turns: DataFrame) -> DataFrame:
    """Normalize the input columns, flag blank and truncated messages, and add ``id_hash``."""

    def normalize_string(name: str) -> Column:
        return coalesce(make_valid_utf8(col(name).cast("string")), lit("")).alias(name)

    require_columns(turns, ["conv_id", *_SORT_COLUMNS], "the conversations")
    rows = turns.select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        normalize_string("role"),
        normalize_string("text"),
    )
    text = col("text")
    is_complete = text.endswith(".") | text.rlike(rf"[.!?][{WHITE_SPACE}]*+\z")
    fault = when(
        ~is_complete, when(text.rlike(f"[^{WHITE_SPACE}]"), TRUNCATED).otherwise(BLANK)
    )
    return rows.withColumns({"fault": fault, "id_hash": xxhash64("conv_id")})


def _repartition_by_part(rows: DataFrame) -> DataFrame:
    """Repartition by part and sort within partitions. Among identical rows, those flagged as duplicates sort last."""
    return rows.repartition(*_PART_KEYS).sortWithinPartitions(
        *_PART_KEYS, *_SORT_COLUMNS, col("fault").eqNullSafe(DUPLICATE)
    )


def _split_into_parts(
    rows: DataFrame, max_part_rows: int, grammar: DialogueGrammar
) -> DataFrame:
    """Add ``part`` and ``border`` to the rows of oversized conversations, and flag duplicates across parts."""

    def compute_transitions(key: tuple, part: Iterator[tuple]) -> Iterator[tuple]:
        turn_numbers, initials, faults = zip(*part)
        yield *key, turn_numbers[-1], initials[-1], grammar.crossings(
            list(zip(initials, faults))
        )

    def compute_boundaries(key: tuple, parts: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (*key, *boundary) for boundary in _compute_part_boundaries(parts, grammar)
        )

    with stored_steps(rows.sparkSession, "conversations") as checkpoint:
        # Checkpointed row ids break ties, so the sort can spread even identical rows across partitions.
        rows = checkpoint(
            rows.withColumn("place", monotonically_increasing_id())
        ).orderBy("conv_id", *_SORT_COLUMNS, "place")
        message_hash = sha2(to_json(struct("conv_id", "role", "text")), 256)
        rows = checkpoint(
            rows.withColumns(
                {"place": monotonically_increasing_id(), "said": message_hash}
            )
        )
        rows = lookup_join(
            rows,
            rows.groupBy("said").agg(F.min("place").alias("first")),
            ["said"],
            ["place"],
        )
        is_duplicate = (col("place") > col("first")) & ~col("fault").eqNullSafe(BLANK)
        fault = when(is_duplicate, DUPLICATE).otherwise(col("fault")).alias("fault")
        rows = materialize(
            rows.select(
                "conv_id",
                expr(f"place DIV {max_part_rows} AS part"),
                *_SORT_COLUMNS,
                fault,
            ),
            "parts",
        )

    symbols = _repartition_by_part(rows).select(
        *_PART_KEYS, "turn", substring("role", 1, 1).alias("initial"), "fault"
    )
    transitions_schema = (
        "moves array<struct<source: int, target: int, cost: long, label: int>>"
    )
    parts = _map_groups(
        symbols,
        2,
        compute_transitions,
        f"conv_id long, part long, turn long, initial string, {transitions_schema}",
        "initial",
    )
    parts = parts.repartition("conv_id").sortWithinPartitions(*_PART_KEYS)
    boundaries = _map_groups(
        parts,
        1,
        compute_boundaries,
        f"conv_id long, part long, border {_BOUNDARY_SCHEMA}",
        "initial",
    )
    return join_null_safe(rows, boundaries, _PART_KEYS)


def _compute_part_boundaries(
    parts: Iterable[tuple], grammar: DialogueGrammar
) -> Iterator[tuple]:
    """Yield each part's entry and exit states on the optimal path, with the preceding turn number and role initial."""
    paths, pending_parts, previous_row = SurvivorPaths(START), deque(), (None, None)

    def iter_entry_states() -> Iterator[int]:
        nonlocal previous_row
        for part, *last_row, transitions in parts:
            pending_parts.append((part, previous_row))
            previous_row = last_row
            grammar.advance(
                paths,
                [
                    Transition(
                        **fields | {"label": (fields["label"], fields["source"])}
                    )
                    for fields in transitions
                ],
            )
            yield from (entry_state for _, entry_state in paths.settled())
        paths.advance(
            transition._replace(label=(transition.label, END))
            for transition in grammar.closing_moves()
        )
        yield from (entry_state for _, entry_state in paths.settled())

    for entry_state, exit_state in pairwise(iter_entry_states()):
        part, predecessor = pending_parts.popleft()
        yield part, (entry_state, exit_state, *predecessor)


def _repair_part(
    part: list[tuple], grammar: DialogueGrammar, edit_cache: dict
) -> tuple:
    """Return one part's counts, audit and messages. Short parts often share a structure, so their edits are cached."""
    boundary = part[0][-1]
    entry_state, exit_state, previous_turn, previous_initial = (
        boundary.values() if boundary else (START, END, None, None)
    )
    seen, symbols = set(), []
    for _, role, text, fault, _ in part:
        symbols.append(
            (role[:1], DUPLICATE if fault != BLANK and (role, text) in seen else fault)
        )
        seen.add((role, text))
    decode_args = (tuple(symbols), entry_state, exit_state)
    edits = edit_cache.get(decode_args) or grammar.decode(*decode_args)
    if len(part) <= _REMEMBERED_LENGTH and len(edit_cache) < _REMEMBERED_PARTS:
        edits = edit_cache[decode_args] = list(edits)

    cost = 0
    audit = []
    messages = []
    remaining_rows = zip(part, symbols)
    for edit, new_role in edits:
        (_, role, text, _, _), (_, fault) = (
            ((None, "", "", None, None), ("", None))
            if edit == "I"
            else next(remaining_rows)
        )
        cost += grammar.price(edit, fault)
        audit.append(edit)
        if edit != "D":
            messages.append((new_role or role, text))

    turn_numbers = {previous_turn, *(row[0] for row in part)} - {None}
    gaps = (
        min(max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers), _MAX_LONG)
        if turn_numbers
        else 0
    )
    initials, faults = zip(*symbols)
    role_transitions = pairwise(
        initials if previous_initial is None else (previous_initial, *initials)
    )
    n_illegal = sum(pair not in _VALID_ROLE_TRANSITIONS for pair in role_transitions)
    return gaps, *map(faults.count, FAULTS), n_illegal, cost, "".join(audit), messages


def _map_groups(
    rows: DataFrame, n_keys: int, func: Callable, schema: str, by: str
) -> DataFrame:
    """Apply ``func`` to each group's key and streamed values. Rows must be sorted by their first ``n_keys`` columns.

    Results are flushed once per input chunk, so neither the input nor the output is fully buffered in memory.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        results, should_flush = [], False

        def iter_records() -> Iterator[tuple]:
            nonlocal should_flush
            for chunk in chunks(batches, by):
                should_flush, columns = True, [
                    column.to_pylist() for column in chunk.columns
                ]
                yield from zip(zip(*columns[:n_keys]), zip(*columns[n_keys:]))

        for key, group in groupby(iter_records(), itemgetter(0)):
            for result in func(key, map(itemgetter(1), group)):
                results.append(result)
                if should_flush:
                    yield list(zip(*results))
                    results, should_flush = [], False
        if results:
            yield list(zip(*results))

    return map_partitions(rows, process_partition, schema)
