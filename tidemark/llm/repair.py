"""Repair the structure of conversations at the least cost.

A well-formed conversation is an optional system turn and then pairs of a user and an
assistant turn, or nothing at all.  Damaged ones are parsed with a weighted grammar whose
terminal rules are edits: keep a turn, give it another role, delete it, or insert an empty
one before it.

The grammar is in Chomsky normal form.  Symbol (p, q) stands for the turns that lead from
state p of a conversation to state q, and its rules are (p, r) -> (p, q) (q, r) for every q.
A derivation can therefore be cut after any turn, so a span needs one cut only, in its
middle: spans of one turn are combined to spans of 2, 4, 8 and so on.  Each cell of a span
holds its cheapest edits, the least in ASCII order among equals.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tidemark.llm.turns import conversations, sorted_turns

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.  Next state by initial of the role.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
START, ENDS = 0, (0, 3)
ROLES = {"u": "user", "a": "assistant"}
RETYPE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
BLANK = "\t\n\x0b\x0c\r "

Span = dict[tuple[int, int], tuple[int, str]]   # (cost, edits) by symbol


def offer(span: Span, symbol: tuple[int, int], cost: int, edits: str) -> None:
    if symbol not in span or (cost, edits) < span[symbol]:
        span[symbol] = cost, edits


@cache
def insertions() -> Span:
    """Closure of the insertion rules: the fewest new turns that lead from one state to another."""
    closed: Span = {(p, p): (0, "") for p in range(len(NEXT))}
    for _ in NEXT:
        for (p, q), (cost, edits) in list(closed.items()):
            for initial in ROLES:
                if initial in NEXT[q]:
                    offer(closed, (p, NEXT[q][initial]), cost + INSERT, edits + "I")
    return closed


@cache
def edited(initial: str, fault: str | None) -> Span:
    """All edits of one turn, after any insertions before it."""
    span: Span = {}
    for (p, q), (cost, edits) in insertions().items():
        offer(span, (p, q), cost + DELETE, edits + "D")
        if fault in ("blank", "duplicate"):
            continue
        cost += TRUNCATED * (fault == "truncated")
        if initial in NEXT[q]:
            offer(span, (p, NEXT[q][initial]), cost, edits + "K")
        for other in ROLES:
            if other in NEXT[q]:
                offer(span, (p, NEXT[q][other]), cost + RETYPE, edits + "R")
    return span


def joined(left: Span, right: Span) -> Span:
    """Cells of two neighbouring spans taken together.

    The edits of a span end with those of its last turn, never with an insertion, so none is
    the beginning of another and the least of the whole consists of the least of its parts.
    """
    span: Span = {}
    for (p, q), (cost, edits) in left.items():
        for r in range(len(NEXT)):
            if (q, r) in right:
                more, then = right[q, r]
                if (p, r) not in span or cost + more <= span[p, r][0]:
                    offer(span, (p, r), cost + more, edits + then)
    return span


def cheapest_repair(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and edits that make (initial, fault) of all turns a well-formed conversation."""
    spans = [edited(*turn) for turn in turns]
    while len(spans) > 1:
        spans = [joined(*spans[at:at + 2]) if at + 1 < len(spans) else spans[at] for at in range(0, len(spans), 2)]
    closed = reduce(joined, spans, {(START, START): (0, "")})
    return min(joined(closed, insertions())[START, end] for end in ENDS if (START, end) in joined(closed, insertions()))


def fault_of(role: str, text: str, seen: set) -> str | None:
    """The first fault of a turn: blank, a duplicate of one in ``seen``, or without a full stop at its end."""
    visible = text.rstrip(BLANK)
    if not visible:
        return "blank"
    key = xxhash.xxh128_digest(f"{role}\0{text}".encode())
    if key in seen:
        return "duplicate"
    seen.add(key)
    return None if visible[-1] in ".!?" else "truncated"


def applied(turns: list[tuple[str, str]], edits: str) -> Iterator[tuple[str, str]]:
    """Role and text of the turns after the repair; a new role is the one that the place asks for."""
    state, rows = START, iter(turns)
    for edit in edits:
        role, text = next(rows) if edit != "I" else ("", "")
        if edit == "D":
            continue
        if edit != "K":
            role = next(name for initial, name in ROLES.items() if initial in NEXT[state])
        state = NEXT[state][role[0]]
        yield role, text


def repaired(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)`` with its faults and its cheapest repair.

    ``gaps``: turn numbers missing between the least and the greatest.  ``blank``,
    ``duplicate``, ``truncated``: turns by their first fault.  ``illegal``: neighbours whose
    roles can't follow each other.  ``cost`` and ``audit``: the edits, a letter each, of Keep,
    Rerole, Delete and Insert.  ``turns``: roles and texts after the repair.

    Turns are in order of their number, then role and text; rows without a number come first.
    Null roles and texts count as empty, and repeated rows as repeated turns.  Rows without
    a conv_id make up one conversation.  A conversation is one row of the result, so
    its task holds it whole; other conversations don't add to that.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for conv_id, found in conversations(batches):
            numbers, said = set(), []
            for number, role, text in found:
                numbers.add(number)
                said.append((role or "", text or ""))
            seen: set = set()
            marks = [(role[:1], fault_of(role, text, seen)) for role, text in said]
            cost, audit = cheapest_repair(marks)
            numbers.discard(None)
            faults = [fault for _, fault in marks]
            rows.append({
                "conv_id": conv_id, "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
                "illegal": sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(marks, marks[1:])),
                "cost": cost, "audit": audit, "turns": [{"role": r, "text": t} for r, t in applied(said, audit)]})
            held += sum(len(text) for _, text in said)
            if held > 1 << 22 or len(rows) == 1000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([("conv_id", pa.int64()), *[(name, pa.int64()) for name in counts], ("audit", pa.string()),
                        ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
    needed = turns.selectExpr("cast(conv_id as long) conv_id", "cast(turn as long) turn", "role", "text")
    return sorted_turns(needed, "turn", "role", "text").mapInArrow(
        run, f"conv_id long, {', '.join(f'{name} long' for name in counts)}, audit string, turns array<struct<role string, text string>>")
