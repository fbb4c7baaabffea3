"""Repair of transcripts, against a search of all edits and a plain table of the cheapest ones.

All turns are made up for the test.
"""

import hashlib
import itertools
import random
import re

import pytest

from candela.llm import conversations
from candela.llm.conversations import Audit, repair_report, repaired_turns

GOOD = re.compile("(s?(ua)+)?")
COST = {"K": 0, "R": 1, "D": 2, "I": 5}


def result(rows, letters):
    """Cost and role initials after edits, or None where they aren't allowed; chosen roles follow from the order."""
    rows, cost, out = iter(rows), 0, ""
    for letter in letters:
        cost += COST[letter]
        if letter != "I":
            initial, fault = next(rows)
            if letter != "D":
                if fault in ("blank", "duplicate"):
                    return None
                cost += 5 * (fault == "truncated")
        if letter == "K":
            out += initial
        elif letter != "D":
            out += "a" if out[-1:] == "u" else "u"
    return (cost, out) if GOOD.fullmatch(out) else None


def every_edit(rows):
    """The cheapest and then first letters of all sequences with up to two turns inserted at a place."""
    options = ["", "I", "II"]
    found = []
    for fills in itertools.product(options, repeat=len(rows) + 1):
        for edits in itertools.product("DKR", repeat=len(rows)):
            letters = fills[0] + "".join(e + f for e, f in zip(edits, fills[1:]))
            done = result(rows, letters)
            if done:
                found.append((done[0], letters))
    return min(found)


def table_search(rows):
    """The same by a table that holds whole strings."""
    def fill(best):
        for a, b in (("", "u"), ("s", "u"), ("a", "u"), ("u", "a")):
            if a in best:
                best[b] = min(best.get(b, (10**9, "")), (best[a][0] + 5, best[a][1] + "I"))
        return best

    best = fill({"": (0, "")})
    for initial, fault in rows:
        new = {}
        for last, (cost, letters) in best.items():
            moves = [(last, 2, "D")]
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                moves.append(("a" if last == "u" else "u", 1 + extra, "R"))
                if (last + initial) in ("s", "u", "su", "ua", "au"):
                    moves.append((initial, extra, "K"))
            for state, more, letter in moves:
                new[state] = min(new.get(state, (10**9, "")), (cost + more, letters + letter))
        best = fill(new)
    return min(best[s] for s in ("", "a") if s in best)


def found(rows, flush=None):
    audit, letters = Audit(), ""
    for i, (initial, fault) in enumerate(rows):
        audit.add(initial, fault)
        if flush and i % flush == 0:
            letters += audit.decided()
    return letters + audit.finished()


def turns(rnd, count):
    return [(rnd.choice("uuaast "), rnd.choice([None, None, None, "truncated", "blank", "duplicate"])) for _ in range(count)]


def test_equals_search_of_all_edits():
    rnd = random.Random(3)
    for _ in range(60):
        rows = turns(rnd, rnd.randrange(4))
        assert found(rows) == every_edit(rows)[1], rows


@pytest.mark.parametrize("flush", [None, 1, 7])
def test_long_transcripts_equal_table(flush):
    rnd = random.Random(4)
    for count in [5, 20, 60, 400]:
        for _ in range(20):
            rows = turns(rnd, count)
            cost, letters = table_search(rows)
            assert found(rows, flush) == letters
            assert result(rows, letters)[0] == cost


def test_hash_collisions_change_nothing(monkeypatch):
    monkeypatch.setattr(conversations, "PRIME", 2)
    rnd = random.Random(5)
    for _ in range(50):
        rows = turns(rnd, 40)
        assert found(rows) == table_search(rows)[1]


def test_decided_edits_are_forgotten():
    audit = Audit()
    for i in range(1000):
        audit.add("ua"[i % 2], None)
    assert len(audit.decided()) > 990 and max(e.depth for _, e in audit.best.values()) < 10


ROWS = [
    # conv_id, turn, role, text, position, missing (clashing names of other columns)
    (1, 0, "system", "Be kind.", 1, "x"), (1, 1, "user", "Hello?", 1, "x"), (1, 2, "assistant", "Yes. \n", 1, "x"),
    (2, None, "user", "First.", 1, "x"), (2, 3, "user", "Second.", 1, "x"), (2, 7, "assistant", "cut off", 1, "x"), (2, 7, "assistant", "cut off", 1, "x"),
    (3, 5, None, None, 1, "x"), (3, 5, "tool", "Result.", 1, "x"), (None, 1, "user", " \t", 1, "x"), (4, 1, "user", "", 1, "x"),
    (5, 1, "assistant", "Same.", 1, "x"), (5, 2, "user", "Ask.", 1, "x"), (5, 3, "assistant", "Same.", 1, "x"),
]
KIND = "conv_id long, turn int, role string, text string, position int, missing string"


def test_report_of_odd_conversations(spark):
    report = {r.conv_id: r for r in repair_report(spark.createDataFrame(ROWS, KIND).repartition(3)).collect()}
    assert len(report) == 6
    # The second copy of a turn is a duplicate; skipped numbers between 3 and 7 are gaps.
    two = report[2]
    assert (two.gaps, two.blank, two.duplicate, two.truncated, two.illegal) == (3, 0, 1, 1, 2)
    assert (report[1].audit, report[1].cost, report[1].gaps) == ("KKK", 0, 0)
    assert report[1].repaired_sha256 == hashlib.sha256(b"system:Be kind.\nuser:Hello?\nassistant:Yes. \n").hexdigest()
    assert (report[None].audit, report[None].cost, report[None].repaired_sha256) == ("D", 2, hashlib.sha256(b"").hexdigest())
    assert (report[3].blank, report[3].illegal, report[4].audit) == (1, 1, "D")
    assert report[5].duplicate == 1


def test_turns_keep_order_and_texts(spark):
    rnd = random.Random(6)
    long = [(9, i, rnd.choice(["user", "assistant"]), f"Turn {i}" + rnd.choice([".", ".", ""]), 0, "") for i in range(700)]
    rows = repaired_turns(spark.createDataFrame(long, KIND).repartition(4)).collect()
    rows.sort(key=lambda r: r.position)
    marks = [(role[0], None if text[-1] == "." else "truncated") for _, _, role, text, *_ in long]
    cost, letters = table_search(marks)
    assert "".join(r.edit for r in rows) == letters and sum(r.cost for r in rows) == cost
    assert [r.text for r in rows if r.edit != "I"] == [r[3] for r in long]
    assert GOOD.fullmatch("".join(r.role[0] for r in rows if r.edit != "D"))


def test_no_turns(spark):
    assert repair_report(spark.createDataFrame([], KIND)).count() == 0
