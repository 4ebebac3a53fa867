"""Secret scan: known patterns, plus strings that pass a battery of randomness tests.

Known patterns are assignments to names like ``password``, access keys and
long hexadecimal runs. Beyond them, each long string whose characters fit an
encoding (hexadecimal, base 32, base 64, or letters with or without digits) is
tested against chance: are the
encoding's symbols equally frequent (chi-squared), do high and low symbols
alternate as often as chance has it (runs), and are neighbours unrelated
(serial correlation)? Text that people write fails these tests. Within a
document the p-values are held against the weighted Benjamini-Hochberg
procedure, where a string's weight is its length: it decides which strings are
proven not random, and the others are reported.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewell.llm.texts import id_and_text, steps

# Kind, pattern, the group that must be long enough, and its least length. In this order kinds win ties.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
KINDS = [kind for kind, *_ in PATTERNS] + ["random"]
# An assignment's name is always followed by a quote, spaces or one of these two.
ASSIGNS = re.compile(r"""(?:word|wd|ret|ken|key)["']?\x20*[:=]""", re.I | re.A)
LONG = re.compile(r"[A-Za-z0-9+/_-]{20,}")
# Letters by how often English and German prose has them, so that the symbols of written words crowd at the start of an alphabet.
COMMON = "enitarsohdlucgmwfbpkvyzjxq"
DIGITS = "0123456789"
# The first encoding that has all characters of a string, and needs at least these kinds of characters in it.
ENCODINGS = (
    (re.compile(r"(?=.*\d)(?=.*[a-f])[0-9a-f]+"), "0123456789abcdef"),
    (re.compile(r"(?=.*\d)(?=.*[A-F])[0-9A-F]+"), "0123456789ABCDEF"),
    (re.compile(r"(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (re.compile(r"(?=.*\d)(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9+/_-]+"), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    (re.compile(r"(?=.*\d)(?=.*[a-z])[a-z0-9]+"), COMMON + DIGITS),
    (re.compile(r"(?=.*\d)(?=.*[A-Z])[A-Z0-9]+"), COMMON.upper() + DIGITS),
    (re.compile(r"[a-z]+"), COMMON),
    (re.compile(r"[A-Z]+"), COMMON.upper()),
    (re.compile(r"[A-Za-z]+"), "".join(c + c.upper() for c in COMMON)),
)
ALPHA = 0.05


def randomness(text: str) -> float | None:
    """p-value of the battery if ``text`` were random symbols of its encoding; None if it fits no encoding."""
    alphabet = next((a for pattern, a in ENCODINGS if pattern.fullmatch(text)), None)
    if alphabet is None:
        return None
    size, n = len(alphabet), len(text)
    order = np.full(128, 0)
    order[list(alphabet.encode())] = np.arange(size)
    order[list(b"-_")] = [size - 2, size - 1]
    symbols = order[np.frombuffer(text.encode(), np.uint8)]
    tail = lambda z: math.erfc(z / math.sqrt(2))
    # Symbols are pooled so that about five are expected of each group.
    groups = max(2, min(size, n // 5))
    counts = np.bincount(symbols * groups // size, minlength=groups)
    expected = np.bincount(np.arange(size) * groups // size, minlength=groups) * n / size
    chi, free = ((counts - expected) ** 2 / expected).sum(), groups - 1
    uniform = tail(max(0.0, ((chi / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free))))
    high = symbols >= size // 2
    runs = 1 + np.count_nonzero(high[1:] != high[:-1])
    alternate = tail(abs(runs - (n + 1) / 2) / math.sqrt((n - 1) / 4))
    spread = symbols - symbols.mean()
    scale = (spread**2).sum()
    related = tail(abs((spread[1:] * spread[:-1]).sum() / scale * math.sqrt(n))) if scale else 0.0
    return min(1.0, 3 * min(uniform, alternate, related))


def not_random(p: list[float], lengths: list[int], alpha: float = ALPHA) -> set[int]:
    """Positions proven not random, with a false-discovery rate of ``alpha`` and weights by length."""
    mean = sum(lengths) / len(lengths)
    weighted = sorted((q * mean / n, i) for i, (q, n) in enumerate(zip(p, lengths, strict=True)))
    last = max((k for k, (q, _) in enumerate(weighted, 1) if q <= alpha * k / len(p)), default=0)
    return {i for _, i in weighted[:last]}


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """All spans as (start, kind number, end), by start and then kind; ends are exclusive."""
    found = []
    for k, (kind, pattern, group, least) in enumerate(PATTERNS):
        if kind == "assign" and not ASSIGNS.search(text):
            continue
        found += [(m.start(), k, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    known = sorted(found)
    # Both lists are walked once: ``reach`` is the farthest end of the known spans that start before a string's end.
    at, reach, tested = 0, 0, []
    for m in LONG.finditer(text):
        while at < len(known) and known[at][0] < m.end():
            at, reach = at + 1, max(reach, known[at][2])
        if reach <= m.start() and (p := randomness(m[0])) is not None:
            tested.append((m.start(), m.end(), p))
    if tested:
        plain = not_random([p for *_, p in tested], [b - a for a, b, _ in tested])
        found += [(a, len(PATTERNS), b) for i, (a, b, _) in enumerate(tested) if i not in plain]
    return sorted(found)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every whole text: counts per known kind, a digest of the known spans, and all spans.

    Spans are written kind:start:end in code points, by start and then kind.
    base_sha256 is the SHA-256 of the known kinds' spans. A null text counts as
    empty and has no spans. Texts of any length are read whole, in time that
    grows with their length.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            counts, digests, spans = [], [], []
            for text in batch.column("text").to_pylist():
                found = find_secrets(text)
                written = [(k, f"{KINDS[k]}:{a}:{b}") for a, k, b in found]
                counts.append([sum(k == j for _, k, _ in found) for j in range(len(PATTERNS))])
                digests.append(hashlib.sha256(",".join(x for k, x in written if k < len(PATTERNS)).encode()).hexdigest())
                spans.append(",".join(x for _, x in written))
            columns = [pa.array(c, pa.int64()) for c in zip(*counts, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *columns, pa.array(digests), pa.array(spans)],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )

    schema = f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return id_and_text(docs).mapInArrow(scan, schema)


def corpus_secrets(spark, folder: str) -> DataFrame:
    """Secrets in all documents."""
    return scan_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
