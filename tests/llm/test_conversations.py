"""Conversation repair against every possible series of edits; all turns are made up."""

import hashlib
import random
import re
from functools import cache

import pytest

from vitalwatch.llm.conversations import Repair, audit_conversations, repair_edits

NO_TURNS = "conv_id long, turn long, role string, text string, audit string"


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        closing = re.sub(r"[\x20\x09-\x0D]", "", text)[-1:]
        found.append("blank" if not closing else "duplicate" if (role, text) in seen else "" if closing in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(turns):
    """(cost, initials, repaired turns) by trying all edits, each place taking up to two inserted turns."""
    found = faults(turns)

    @cache
    def rest(at, roles):
        """Best edits from turn ``at`` on, when the initials so far are ``roles`` (shortened to what matters)."""
        options = []
        if at == len(turns):
            if re.fullmatch("(s?(ua)+)?", roles):
                options.append((0, "", ()))
        else:
            role, text = turns[at]
            ways = [(4, "D", None)]
            if found[at] not in ("blank", "duplicate"):
                more = 3 * (found[at] == "truncated")
                ways += [(more, "K", role), (3 + more, "R", "user"), (3 + more, "R", "assistant")]
            for price, initial, name in ways:
                after = roles + (name or "")[:1]
                if re.fullmatch("s?(ua)*u?", after):
                    later = rest(at + 1, after)
                    if later:
                        options.append((price + later[0], initial + later[1], (((name, text),) if name else ()) + later[2]))
        if not roles.endswith("II"):
            for name in ("user", "assistant"):
                after = roles + name[0]
                if re.fullmatch("s?(ua)*u?", after) and len(after) <= 2 * len(turns) + 2:
                    later = rest(at, after)
                    if later:
                        options.append((3 + later[0], "I" + later[1], ((name, ""), *later[2])))
        return min(options) if options else None

    return rest(0, "")


def test_edits_match_all_possible_ones():
    draw = random.Random(4)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", "a.b", "Wait. "]
    for _ in range(600):
        turns = [(draw.choice(["user", "assistant", "system", "tool", " "]), draw.choice(texts)) for _ in range(draw.randint(0, 6))]
        repair, edits = Repair(), []
        for n, ((role, text), fault) in enumerate(zip(turns, faults(turns), strict=True)):
            repair.add(n, role, text, fault or None)
            edits += repair.settled()
        edits += repair.finish()
        cost, initials, repaired = cheapest(tuple(turns))
        assert (sum(e[1] for e in edits), "".join(e[0] for e in edits)) == (cost, initials), turns
        assert tuple((e[5], e[6]) for e in edits if e[5] is not None) == repaired


@pytest.mark.parametrize("roles", ["ua", "uaa", "uua", "usa", "uas", "sau", "uaua" * 5 + "a", "random"])
def test_only_the_unsettled_end_is_held(roles):
    names, draw = {"u": "user", "a": "assistant", "s": "system"}, random.Random(1)
    repair, waiting = Repair(), 0
    for n in range(3000):
        role = draw.choice("uas") if roles == "random" else roles[n % len(roles)]
        repair.add(n, names[role], f"{n}.", None)
        waiting += 1 - sum(edit[0] != "I" for edit in repair.settled())
        assert waiting < 20


def test_a_long_run_of_one_role_settles_when_it_ends():
    repair, edits = Repair(), []
    for n in range(30_000):
        repair.add(n, "user" if n < 29_900 or n % 2 == 0 else "assistant", f"{n}.", None)
        edits += repair.settled()
    assert len(edits) > 29_900
    edits += repair.finish()
    assert sum(edit[1] for edit in edits) == 3 * 14_950


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, "x")]])
def test_empty_and_null_rows(spark, rows):
    got = audit_conversations(spark.createDataFrame(rows, NO_TURNS)).collect()
    assert [tuple(r) for r in got] == [(None, 0, 1, 0, 0, 0, 4, "D", hashlib.sha256().hexdigest())] * len(rows)


def test_conversations_with_odd_turns(spark):
    long = "word " * 200_000 + "."
    rows = [
        (1, 0, "user", "Hello.", ""), (1, 1, "assistant", long, ""), (1, 1, "assistant", long, ""), (1, 5, "assistant", "cut off", ""),
        (2, 3, "user", "Anyone?", ""), (2, None, "system", "Be kind.", ""),
        (3, 0, "system", None, ""),
    ]
    got = {r.conv_id: r for r in audit_conversations(spark.createDataFrame(rows, NO_TURNS)).collect()}
    text = f"user:Hello.\nassistant:{long}"
    assert got[1] == (1, 3, 0, 1, 1, 2, 8, "KKDD", hashlib.sha256(text.encode()).hexdigest())
    text = "system:Be kind.\nuser:Anyone?\nassistant:"
    assert got[2] == (2, 0, 0, 0, 0, 0, 3, "KKI", hashlib.sha256(text.encode()).hexdigest())
    assert got[3] == (3, 0, 1, 0, 0, 0, 4, "D", hashlib.sha256().hexdigest())
    edits = repair_edits(spark.createDataFrame(rows, NO_TURNS)).where("conv_id = 1").collect()
    assert [(e.edit, e.fault, e.turn, e.role) for e in edits] == [
        ("K", None, 0, "user"), ("K", None, 1, "assistant"), ("D", "duplicate", 1, None), ("D", "truncated", 5, None)
    ]
