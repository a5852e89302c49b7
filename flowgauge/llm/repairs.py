"""Repair the turn structure of conversations with the cheapest edits.

A well-formed conversation is empty or holds an optional system turn and then pairs of a user and an
assistant turn.  Every turn is kept (K), given another role (R) or deleted (D), and empty turns can
be inserted (I); the letters in order are the conversation's audit.  A backward pass finds the cost from every place to
the end.  The steps that keep to it can form many equally cheap audits.  Places are
then ranked by their least audit of 1, 2, 4, ... letters, each rank being made of two earlier ones, and the
ranks lead along the least audit of all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Which role, by its initial, may follow which; "" is the start.
FOLLOWS = {"": ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}
LAST = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
BLANKS = " \t\n\x0b\x0c\r"
CONVERSATIONS_AT_ONCE = 200

# Places are pairs of the turns passed so far and the initial of the last role.
Place = tuple[int, str]


def find_faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn: `blank`, `duplicate` of an earlier one, `truncated` (no closing mark), or ''."""
    seen, faults = set(), []
    for turn in turns:
        said = turn[1].strip(BLANKS)
        faults.append("blank" if not said else "duplicate" if turn in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add(turn)
    return faults


def _steps(turns: list[tuple[str, str]], faults: list[str], place: Place) -> Iterator[tuple[str, int, Place]]:
    """The edits possible at a place: letter, cost and the place they lead to."""
    at, last = place
    if at < len(turns):
        yield "D", DELETE, (at + 1, last)
        if faults[at] not in ("blank", "duplicate"):
            extra = TRUNCATED if faults[at] else 0
            if turns[at][0][:1] in FOLLOWS[last]:
                yield "K", extra, (at + 1, turns[at][0][:1])
            for role in FOLLOWS[last]:
                if role in ROLES:
                    yield "R", REROLE + extra, (at + 1, role)
    for role in FOLLOWS[last]:
        if role in ROLES:
            yield "I", INSERT, (at, role)


def cheapest_steps(turns: list[tuple[str, str]], faults: list[str]) -> tuple[int, dict[Place, list[tuple[str, Place]]]]:
    """The least cost, and for every place on a cheapest way the letters that stay on one, with where they lead."""
    end = len(turns)
    left = {(end, last): 0.0 if last in LAST else float("inf") for last in FOLLOWS}
    for at in range(end, -1, -1):
        for _ in FOLLOWS:  # inserted turns follow each other within one place of the conversation
            for last in FOLLOWS:
                ways = [cost + left[to] for _, cost, to in _steps(turns, faults, (at, last)) if to in left]
                left[at, last] = min([left.get((at, last), float("inf")), *ways])
    ways, open_places = {}, [(0, "")]
    while open_places:
        place = open_places.pop()
        if place not in ways:
            ways[place] = [(letter, to) for letter, cost, to in _steps(turns, faults, place) if cost + left[to] == left[place]]
            open_places += [to for _, to in ways[place]]
    return int(left[0, ""]), ways


def rank_places(ways: dict[Place, list[tuple[str, Place]]]) -> dict[Place, int]:
    """Ranks of the places by the least audit that leads from each to the end.

    `reached` holds where a place's least audit of the present length can end; joining it to the least audit from
    there doubles the length.  Once no more places are told apart, longer audits can't change the order."""
    rank = {place: min((letter for letter, _ in steps), default="") for place, steps in ways.items()}
    reached = {place: {to for letter, to in steps if letter == rank[place]} or {place} for place, steps in ways.items()}
    while True:
        pairs = {place: (rank[place], min(rank[to] for to in reached[place])) for place in ways}
        order = {pair: number for number, pair in enumerate(sorted(set(pairs.values())))}
        told_apart = len(set(rank.values()))
        reached = {place: set().union(*(reached[to] for to in reached[place] if rank[to] == pairs[place][1])) for place in ways}
        rank = {place: order[pairs[place]] for place in ways}
        if len(order) == told_apart:
            return rank


def repair(turns: list[tuple[str, str]], faults: list[str]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost, audit and repaired turns (role and text)."""
    cost, ways = cheapest_steps(turns, faults)
    rank = rank_places(ways)
    audit, repaired, place = [], [], (0, "")
    while ways[place]:
        letter, to = min(ways[place], key=lambda step: (step[0], rank[step[1]]))
        if letter != "D":
            role, text = ("", "") if letter == "I" else turns[place[0]]
            repaired.append((role if letter == "K" else ROLES[to[1]], text))
        audit.append(letter)
        place = to
    return cost, "".join(audit), repaired


RESULT = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                    ("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def _repaired(conv_id: int | None, rows: list[dict]) -> dict:
    turns = [(row["role"], row["text"]) for row in rows]
    numbers = {row["turn"] for row in rows if row["turn"] is not None}
    faults = find_faults(turns)
    illegal = sum(b[0][:1] not in FOLLOWS.get(a[0][:1] or None, ()) for a, b in zip(turns, turns[1:]))
    cost, audit, repaired = repair(turns, faults)
    return {"conv_id": conv_id, "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": illegal, "cost": cost, "audit": audit, "repaired": [{"role": r, "text": t} for r, t in repaired]}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per `conv_id`: faults found, `cost`, `audit` and the `repaired` turns.

    `turns` has `conv_id`, `turn`, `role` and `text`.  They are taken by number, those without one first, ties by role
    and text.  `gaps` counts missing numbers, `illegal` neighbours whose roles may not follow each other.  A null role or
    text is empty, a turn without a role can't stay as it is, a repeated row is a duplicate turn, rows without a `conv_id` form one conversation, and an empty table
    gives an empty result.  Rows arrive sorted, and a task holds one conversation at a time.
    """
    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        done = (_repaired(conv_id, list(own)) for conv_id, own in groupby(rows, lambda row: row["conv_id"]))
        while some := list(islice(done, CONVERSATIONS_AT_ONCE)):
            yield pa.RecordBatch.from_pylist(some, RESULT)

    empty = F.lit("")
    ordered = (turns.select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text"))
    counts = ", ".join(f"{name} long" for name in RESULT.names[:7])
    return ordered.mapInArrow(stream, f"{counts}, audit string, repaired array<struct<role:string,text:string>>")
