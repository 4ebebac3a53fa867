"""Repair of chat conversations, with an audit of the cheapest edits.

A conversation is well formed if its roles' initials read ``(s?(ua)+)?``: an
optional system turn, then user and assistant in turn. Dynamic programming
over that pattern's states finds the cheapest edits: Keep, Rerole, Delete or
Insert, written by their initials. Equally cheap edits are told apart by their
audit, the first in ASCII order.

Audits are persistent: each is a linked node that shares its beginning with
others. A node knows a rolling hash of its letters and its ancestors at
distances of 1, 2, 4, ..., so two audits are compared by a search for their
longest common prefix and never spelt out.

Spark sorts the turns and a task reads them as a stream, so what a
conversation holds in memory doesn't grow with its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
SPACE = r"\x20\x09-\x0D"
# States of the pattern: nothing yet, after the system turn, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
COMPLETE = (START, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}
BASE, MODULUS = 1_000_003, (1 << 61) - 1


class Audit:
    """A sequence of edit initials that ends in ``letter``; ``up`` holds the ancestors 1, 2, 4, ... letters back."""

    __slots__ = ("digest", "letter", "size", "up")

    def __init__(self, parent: Audit | None = None, letter: str = "", digest: int = 0):
        self.letter, self.digest = letter, digest
        self.size, self.up = 0, []
        if parent is not None:
            self.size = parent.size + 1
            while parent is not None:
                self.up.append(parent)
                at = len(self.up) - 1
                parent = parent.up[at] if at < len(parent.up) else None

    def back(self, steps: int) -> Audit:
        node = self
        while steps:
            high = steps.bit_length() - 1
            node, steps = node.up[high], steps - (1 << high)
        return node

    def __str__(self) -> str:
        letters, node = [], self
        while node.up:
            letters.append(node.letter)
            node = node.up[0]
        return "".join(reversed(letters))


def extend(audit: Audit, letter: str, made: dict[int, Audit]) -> Audit:
    """``audit`` with one more letter. Equal audits are one node.

    ``made`` holds the audits made at this turn by their rolling hash. An
    equal hash is verified by the letter and the parent, and a collision gets
    the next free number.
    """
    digest = (audit.digest * BASE + ord(letter)) % MODULUS
    while (found := made.get(digest)) is not None:
        if found.letter == letter and found.up[0] is audit:
            return found
        digest += 1
    made[digest] = node = Audit(audit, letter, digest)
    return node


def comes_first(a: Audit, b: Audit) -> bool:
    """Whether audit ``a`` precedes ``b`` in ASCII order; a beginning precedes the whole."""
    x, y = a.back(max(0, a.size - b.size)), b.back(max(0, b.size - a.size))
    if x is y:
        return a.size < b.size
    for k in reversed(range(len(x.up))):
        # Halve the distance to the end of the longest common prefix. Equal hashes count only for the same node.
        if k < len(x.up) and (x.up[k].digest != y.up[k].digest or x.up[k] is not y.up[k]):
            x, y = x.up[k], y.up[k]
    return x.letter < y.letter


class Repair:
    """The cheapest edits of one conversation, fed turn by turn.

    ``best`` has, for each state reached, the cost, the audit and a running
    SHA-256 of the repaired turns.
    """

    def __init__(self):
        self.best = {START: (0, Audit(), None)}
        self.insert({})

    def offer(self, best: dict, state: int, cost: int, audit: Audit, letter: str, made: dict, written: tuple) -> bool:
        held = best.get(state)
        if held and held[0] < cost:
            return False
        longer = extend(audit, letter, made)
        if held and held[0] == cost and not comes_first(longer, held[1]):
            return False
        best[state] = (cost, longer, written)
        return True

    def insert(self, made: dict) -> None:
        """Turns with an empty text may come in anywhere."""
        waiting = list(self.best)
        while waiting:
            state = waiting.pop()
            cost, audit, digest = self.best[state]
            for initial, role in ROLES.items():
                onward = FOLLOWS[initial].get(state)
                if onward is not None and self.offer(self.best, onward, cost + INSERT, audit, "I", made, digest):
                    self.best[onward] = (*self.best[onward][:2], joined(digest, role, ""))
                    waiting.append(onward)

    def turn(self, role: str, text: str, must_go: bool, truncated: bool) -> None:
        best, made = {}, {}
        for state, (cost, audit, digest) in self.best.items():
            self.offer(best, state, cost + DELETE, audit, "D", made, (digest, None))
            if must_go:
                continue
            cost += TRUNCATED * truncated
            if (onward := FOLLOWS.get(role[:1], {}).get(state)) is not None:
                self.offer(best, onward, cost + KEEP, audit, "K", made, (digest, role))
            for initial, other in ROLES.items():
                if (onward := FOLLOWS[initial].get(state)) is not None:
                    self.offer(best, onward, cost + REROLE, audit, "R", made, (digest, other))
        # Only the edits that win are written to a digest.
        self.best = {s: (c, a, digest if name is None else joined(digest, name, text)) for s, (c, a, (digest, name)) in best.items()}
        self.insert(made)

    def result(self) -> tuple[int, str, str]:
        """Cost, audit and SHA-256 of the repaired conversation."""
        won = None
        for state in COMPLETE:
            held = self.best.get(state)
            if held and (won is None or held[0] < won[0] or held[0] == won[0] and comes_first(held[1], won[1])):
                won = held
        cost, audit, digest = won
        return cost, str(audit), (digest or hashlib.sha256()).hexdigest()


def joined(digest, role: str, text: str):
    """The digest of what was written so far and one more ``role:text``, after a line break unless it is the first."""
    longer = digest.copy() if digest else hashlib.sha256()
    longer.update(f"{chr(10) if digest else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
    return longer


def faults(text: Column, seen: Column) -> Column:
    """The first fault of a turn: ``blank``, ``duplicate`` (of an earlier role and text) or ``truncated``; else null."""
    return (
        F.when(~text.rlike(f"[^{SPACE}]"), "blank")
        .when(seen > 1, "duplicate")
        .when(~text.rlike(rf"[.!?][{SPACE}]*\z"), "truncated")
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Find the cheapest repair of each conversation.

    ``turns`` holds conv_id, turn, role and text. A row whose ``absent`` column
    is true only names its conversation, which may have no turns at all. Turns
    are taken in order, null first; rows of the same turn by role and text. A
    null role or text counts as one space. Roles go by their first letter.

    Returns a row per conversation (null is one too): conv_id; gaps, the
    numbers missing between the first and last turn; the turns that are blank,
    duplicate or truncated; illegal, the neighbours out of order; cost and
    audit of the edits; and repaired_sha256 of the repaired ``role:text`` lines.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    absent = F.coalesce("absent", F.lit(False)) if "absent" in turns.columns else F.lit(False)
    present = lambda name: F.when(~absent, F.coalesce(name, F.lit(" ")))
    rows = turns.select("conv_id", F.when(~absent, F.col("turn")).cast("long").alias("turn"), present("role").alias("role"), present("text").alias("text"), absent.alias("absent"))
    # Both the window and the last sort keep a conversation's rows where they are. Copies are numbered by Spark, which spills.
    copies = Window.partitionBy("conv_id", "role", F.xxhash64("text"), "text").orderBy(F.col("turn").asc_nulls_first())
    marked = rows.repartition("conv_id").withColumn("seen", F.row_number().over(copies)).withColumn("fault", F.when(~F.col("absent"), faults(F.col("text"), F.col("seen"))))
    ordered = marked.sortWithinPartitions("conv_id", "absent", F.col("turn").asc_nulls_first(), "role", "text", "seen")

    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    names = ["conv_id", *counts, "audit", "repaired_sha256"]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        done, here, state = [], None, None

        def finished() -> dict:
            cost, audit, digest = state.result()
            gaps = last - first + 1 - different if different else 0
            return dict(zip(names, (here[0], gaps, *found.values(), illegal, cost, audit, digest), strict=True))

        for batch in batches:
            schema = schema or pa.schema([("conv_id", batch.schema.field("conv_id").type), *((c, pa.int64()) for c in counts), ("audit", pa.string()), ("repaired_sha256", pa.string())])
            for conv, turn, role, text, absent, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "absent", "fault")), strict=True):
                if here != (conv,):
                    if here:
                        done.append(finished())
                    here, state, first, last, different, illegal, before = (conv,), Repair(), None, None, 0, 0, None
                    found = {"blank": 0, "duplicate": 0, "truncated": 0}
                if absent:
                    continue
                if turn is not None and turn != last:
                    first, last, different = turn if first is None else first, turn, different + 1
                if fault:
                    found[fault] += 1
                illegal += before is not None and before + role[:1] not in LEGAL
                before = role[:1]
                state.turn(role, text, fault in ("blank", "duplicate"), fault == "truncated")
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
        if here:
            yield pa.RecordBatch.from_pylist([finished()], schema)

    columns = "".join(f", {c} long" for c in counts)
    return ordered.select("conv_id", "turn", "role", "text", "absent", "fault").mapInArrow(repair, f"conv_id {kind}{columns}, audit string, repaired_sha256 string")
