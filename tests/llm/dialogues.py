"""Pure Python reference implementation of conversation repair, using uniform-cost search over edit scripts."""

import hashlib
import heapq
import re
from collections import defaultdict
from itertools import pairwise


def find_min_cost_repair(
    messages: list[tuple[str, str, str | None]],
) -> tuple[int, str, tuple]:
    """Return (cost, audit, repaired messages) for the minimum-cost repair of (role, text, fault) messages."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, repaired = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if not re.fullmatch("s?(ua)*u?", initials) or (position, initials) in visited:
            continue
        if position == len(messages) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        visited.add((position, initials))
        edits = [(3, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        for role, text, fault in messages[position : position + 1]:
            edits.append((4, "D", 1, []))
            if fault in (None, "truncated"):
                edits.append((3 * bool(fault), "K", 1, [(role, text)]))
                edits += [
                    (3 + 3 * bool(fault), "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit_code, step, added in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    position + step,
                    (*repaired, *added),
                ),
            )


def expected_repair_summaries(rows: list[tuple], extra_ids: tuple = ()) -> list[tuple]:
    """Return the expected summarize_repairs output for (conv_id, turn, role, text) rows.

    Conversations in ``extra_ids`` are included even if they have no rows.
    """
    conversations = defaultdict(list, {conv_id: [] for conv_id in extra_ids})
    result = []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, turns in conversations.items():
        messages = []
        for *_, role, text in sorted(turns):
            chars = re.findall(r"[^\x20\x09-\x0D]", text)
            is_duplicate = (role, text) in [message[:2] for message in messages]
            fault = (
                "blank"
                if not chars
                else (
                    "duplicate"
                    if is_duplicate
                    else None if chars[-1] in ".!?" else "truncated"
                )
            )
            messages.append((role, text, fault))
        turn_numbers = {turn for has_turn_number, turn, *_ in turns if has_turn_number}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = [
            sum(message[2] == name for message in messages)
            for name in ("blank", "duplicate", "truncated")
        ]
        illegal_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(messages)
        )
        cost, audit, repaired = find_min_cost_repair(messages)
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        result.append(
            (conv_id, gaps, *fault_counts, illegal_transitions, cost, audit, digest)
        )
    return result
