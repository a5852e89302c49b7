"""Repair of made-up conversations against trying all edits."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowgauge.llm.repairs import find_faults, repair, repair_conversations


def all_edits(turns, faults, inserts=3):
    """Cost and audit of every way to edit the turns that leaves a well-formed conversation."""
    ways = [(0, "", "", inserts)]
    for turn, fault in [*zip(turns, faults), (None, None)]:
        for _ in range(inserts):
            ways += [(c + 5, audit + "I", roles + role, left - 1) for c, audit, roles, left in ways if left for role in "ua"]
            ways = list(set(ways))
        if turn:
            more = 5 if fault == "truncated" else 0
            kept = [] if fault in ("blank", "duplicate") else [("R", 1 + more, "u"), ("R", 1 + more, "a")]
            kept += [("K", more, turn[0][:1])] if kept and turn[0] else []
            ways = [(c + cost, audit + letter, roles + role, left) for c, audit, roles, left in ways
                    for letter, cost, role in [("D", 2, ""), *kept]]
    return [(c, audit) for c, audit, roles, _ in ways if re.fullmatch("(s?(ua)+)?", roles)]


TURN = st.tuples(st.sampled_from(["user", "assistant", "system", "tool", ""]), st.sampled_from(["a.", "b!", "c", " ", "d?"]))


@settings(max_examples=150, deadline=None)
@given(st.lists(TURN, max_size=4))
def test_repair_is_the_least_of_all_cheapest_edits(turns):
    faults = find_faults(turns)
    cost, audit, repaired = repair(turns, faults)
    assert (cost, audit) == min(all_edits(turns, faults))
    assert re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in repaired))
    assert [text for _, text in repaired if text] == [t for (_, t), e in zip(turns, audit.replace("I", "")) if e != "D"]


def test_ranks_decide_between_equally_cheap_edits():
    turns = [("assistant", f"{i}.") for i in range(60)]
    cost, audit, repaired = repair(turns, find_faults(turns))
    assert cost == 30 and audit == "RK" * 30 and len(repaired) == 60


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string, audit string, cost string"
    rows = [(1, 0, "user", "Hi.", "x", "y"), (1, 3, "assistant", "Yes.", "x", "y"), (1, 3, "assistant", "Yes.", "x", "y"),
            (2, None, None, None, "x", "y"), (2, None, "user", "No end", "x", "y"),
            (None, 1, "assistant", "é 日本. " * 50_000, "x", "y"), (None, 0, "user", "\t", "x", "y")]
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, schema)).collect()}
    first = found[1]
    assert (first.gaps, first.duplicate, first.cost, first.audit) == (2, 1, 2, "KKD")
    assert [tuple(t) for t in first.repaired] == [("user", "Hi."), ("assistant", "Yes.")]
    assert (found[2].gaps, found[2].blank, found[2].truncated, found[2].illegal, found[2].audit) == (0, 1, 1, 1, "DD")
    assert (found[None].blank, found[None].audit, found[None].repaired) == (1, "DD", [])
    assert repair_conversations(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("role", ["user", "system"])
def test_a_lone_turn_goes(role):
    assert repair([(role, "Hi.")], [""]) == (2, "D", [])
