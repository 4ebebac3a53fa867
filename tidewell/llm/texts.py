"""Small helpers shared by the corpus operators: whole texts, words and token splitting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of anything but the six ASCII white-space characters.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Texts handed to one vectorised step inside a task, in bytes. A single longer text is a step of its own.
STEP_BYTES = 4 << 20


def whole_text(text: Column | str = "text") -> Column:
    """The text, with null counted as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, whatever the locale."""
    return F.translate(text, UPPER, UPPER.lower())


def hash_share(doc_id: Column, parts: int) -> Column:
    """crc32 of the id written as text, modulo ``parts``: a fixed fold that any engine can repeat."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % F.lit(parts)


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only the id and the whole text, so other columns of any name can't clash with an operator's own."""
    return docs.select("doc_id", whole_text("text").alias("text"))


def steps(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``limit`` bytes of ``column``, whatever the number of rows."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).to_pylist()
        start = total = 0
        for at, size in enumerate(sizes):
            total += size or 0
            if total >= limit:
                yield batch.slice(start, at + 1 - start)
                start, total = at + 1, 0
        if start < batch.num_rows:
            yield batch.slice(start)


class WordHashes(dict):
    """64-bit hashes of words, remembered for as many words as fit a task's memory."""

    MOST = 500_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.MOST:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.array(list(map(self.__getitem__, words)), np.uint64)


def lower_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text. On bytes, lower() changes only A-Z and split() knows only ASCII white space."""
    return text.lower().split()


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    return batch.column(column).cast(pa.binary()).to_pylist()


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))
