"""Conversation repair against a search over all edits."""

from __future__ import annotations

import re
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm.repair import applied, cheapest_repair, repaired

FAULTS = (None, "blank", "duplicate", "truncated")


def by_trying_all(turns):
    """The cheapest edits, least in ASCII order, among all of up to two insertions before each turn and at the end."""
    per_turn = []
    for initial, fault in turns:
        extra = int(fault == "truncated")
        own = [(3, "D", "")]
        if fault not in ("blank", "duplicate"):
            own += [(extra, "K", initial or " "), (2 + extra, "R", "u"), (2 + extra, "R", "a")]
        per_turn.append([(2 * len(new) + cost, "I" * len(new) + edit, new + left)
                         for new in ("", "u", "a", "ua", "au") for cost, edit, left in own])
    per_turn.append([(2 * len(new), "I" * len(new), new) for new in ("", "u", "a", "ua", "au")])
    return min((sum(c for c, _, _ in way), "".join(e for _, e, _ in way)) for way in product(*per_turn)
               if re.fullmatch("(s?(ua)+)?", "".join(left for _, _, left in way)))


@settings(deadline=None, max_examples=150)
@given(st.lists(st.tuples(st.sampled_from(["s", "u", "a", "t", ""]), st.sampled_from(FAULTS)), max_size=4))
def test_repair_is_the_cheapest_of_all(turns):
    assert cheapest_repair(turns) == by_trying_all(turns)


def test_long_conversation_needs_no_more_than_it_lacks():
    turns = [("u", None), ("a", None)] * 5000
    assert cheapest_repair(turns) == (0, "K" * 10_000)
    assert cheapest_repair(turns[:5000] + turns[5001:])[0] == 2


def test_repaired_turns_take_the_role_that_fits():
    said = [("system", "S."), ("assistant", "1."), ("assistant", "2."), ("tool", "3.")]
    cost, edits = cheapest_repair([(role[0], None) for role, _ in said])
    roles = "".join(role[0] for role, _ in applied(said, edits))
    assert re.fullmatch("(s?(ua)+)?", roles) and cost == 5


def test_odd_conversations(spark):
    # Chat turns made up for this test, some damaged on purpose.
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."),
        (2, 5, "user", "Hi."), (2, 5, "user", "Hi."), (2, 9, "assistant", "Cut off here"), (2, None, "system", "Be brief!"),
        (3, 0, None, None), (3, 1, "user", " \n "),
        (4, 0, "user", "Wait."),
        (None, 0, "assistant", "Who?"),
        (5, 0, "user", "x" * 2_000_000 + "."), (5, 1, "assistant", "Long.\n"),
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, cost string")
    got = {r.conv_id: r for r in repaired(df.repartition(4)).collect()}
    counts = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    assert counts(got[1]) == (0, 0, 0, 0, 0, 0, "KK")
    assert counts(got[2]) == (3, 0, 1, 1, 1, 4, "KKDK")
    assert [(t.role, t.text) for t in got[2].turns] == [("system", "Be brief!"), ("user", "Hi."), ("assistant", "Cut off here")]
    assert counts(got[3]) == (0, 2, 0, 0, 1, 6, "DD") and got[3].turns == []
    assert counts(got[4])[-2:] == (2, "KI") and got[4].turns[1] == ("assistant", "")
    assert counts(got[None])[-2:] == (2, "IK")
    assert counts(got[5])[-2:] == (0, "KK")
    assert repaired(df.limit(0)).count() == 0
