"""Conversation repair against a search through all edits. The chat turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from tidewell.llm.conversations import Audit, comes_first, extend, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, absent boolean, cost string, seen int"
SPACES = " \t\n\v\f\r"


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        bare = text.strip(SPACES)
        found.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(turns):
    """Try every edit of every turn, with up to two insertions in each gap."""
    marks, best = faults(turns), None
    inserts = [(), *itertools.product(("user", "assistant"), repeat=1), *itertools.product(("user", "assistant"), repeat=2)]
    ways = [[("D", None), *([] if fault in ("blank", "duplicate") else [("K", role), ("R", "user"), ("R", "assistant")])] for (role, _), fault in zip(turns, marks, strict=True)]
    for edits in itertools.product(*ways):
        for gaps in itertools.product(inserts, repeat=len(turns) + 1):
            cost, audit, lines = 0, "", []
            for i, gap in enumerate(gaps):
                cost, audit, lines = cost + 5 * len(gap), audit + "I" * len(gap), [*lines, *((role, "") for role in gap)]
                if i < len(turns):
                    letter, role = edits[i]
                    cost += {"K": 0, "R": 1, "D": 2}[letter] + 5 * (letter != "D" and marks[i] == "truncated")
                    audit += letter
                    lines += [] if letter == "D" else [(role, turns[i][1])]
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in lines)) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()
    return best


def expected(conv, rows):
    rows = sorted((r for r in rows if not r[4]), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or " ", r[3] or " "))
    turns = [(" " if r[2] is None else r[2], " " if r[3] is None else r[3]) for r in rows]
    numbers, marks = {r[1] for r in rows} - {None}, faults(turns)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (conv, gaps, *(marks.count(x) for x in ("blank", "duplicate", "truncated")), illegal, *cheapest(turns))


@pytest.fixture(scope="module")
def rows():
    rng, found = random.Random(11), []
    for conv in range(70):
        for turn in range(rng.randrange(1, 4)):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None, ""])
            text = rng.choice(["Hi.", "Yes!", "What? \n", "half a", " ", None, "", "é 😀."])
            found.append((conv, rng.choice([turn, turn, 9, None]), role, text, rng.random() < 0.1, "x", 1))
    return found + [(None, 1, "user", "A.", False, "", 0), (None, 2, "assistant", "B.", None, "", 0), (900, 1, "user", "A.", True, "", 0)]


def test_repairs_are_the_cheapest_of_all(spark, rows):
    got = {r.conv_id: tuple(r) for r in repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()}
    assert got == {conv: expected(conv, [r for r in rows if r[0] == conv]) for conv in {r[0] for r in rows}}


def test_long_conversations_and_empty_tables(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
    turns = [(1, i, "user", f"{i}.", False, "", 0) for i in range(5001)]
    row = repair_conversations(spark.createDataFrame(turns, SCHEMA)).first()
    assert (row.cost, row.audit) == (2502, "D" + "KR" * 2500)


def test_audits_compare_like_their_text(monkeypatch):
    import tidewell.llm.conversations as module

    monkeypatch.setattr(module, "MODULUS", 7)  # nearly every hash collides
    rng, level = random.Random(2), [Audit()]
    for _ in range(9):
        made = {}
        level = [extend(a, letter, made) for a in level for letter in rng.sample("DIKR", 2)][:60]
        for a, b in itertools.product(rng.sample(level, min(12, len(level))), repeat=2):
            assert comes_first(a, b) == (str(a) < str(b)) and (a is b) == (str(a) == str(b))
