"""SentencePiece encoding and decoding: the most likely pieces by Viterbi search.

The pieces of a vocabulary stand in a double-array trie over UTF-8 bytes. For
a batch of words, numpy walks the trie from all positions at once, which gives
every piece that matches anywhere; then a Viterbi pass over word offsets keeps
the best-scored way to each position. Characters that no piece covers become
byte pieces. Spaces are written as the marker U+2581, and one more stands
before the text, so decoding returns exactly the text that was encoded.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.texts import steps, whole_text

MARK = "▁"
# A space opens a word, and no piece goes on past the end of a word or holds a line break.
WORDS = re.compile(r" *[^ \n]+| +|\n")
# What a character without a piece costs, below the worst piece.
UNKNOWN_COST = 10.0
# A task forgets its encoded words beyond this many, to keep its memory bounded.
MOST_WORDS = 500_000


@dataclass
class Vocabulary:
    """Double-array trie (base, check, piece at each node), log scores, and what each piece decodes to."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    decoded: list[bytes]


def build_trie(pieces: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Base, check and piece arrays: the child of node s by byte c is t = base[s] + c + 1 if check[t] == s."""
    tree: list[dict[int, int]] = [{}]
    ends = {}
    for text, number in pieces.items():
        node = 0
        for c in text:
            if c not in tree[node]:
                tree[node][c] = len(tree)
                tree.append({})
            node = tree[node][c]
        ends[node] = number
    size = 4 * len(tree) + 1024
    base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    used = bytearray(size)
    used[0] = 1
    # Only children fill the gaps from the front; families are placed from where the last one found room.
    gap, room, queue = 1, 1, [(0, 0)]
    for node, slot in queue:
        if node in ends:
            piece[slot] = ends[node]
        children = sorted(tree[node])
        if not children:
            continue
        if len(children) == 1:
            gap = used.index(0, gap)
            start = gap - children[0] - 1
        else:
            start, tries = room - children[0] - 1, 0
            while any(used[start + c + 1] for c in children):
                start, tries = start + 1, tries + 1
            room = start + children[0] + 1 if tries > 64 else room
        base[slot] = start
        for c in children:
            used[start + c + 1] = 1
            check[start + c + 1] = slot
            queue.append((tree[node][c], start + c + 1))
    return base, check, piece


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model with byte pieces; by default piece_bpe_32k.model in TOKENIZER_DIR.

    Models trained by merging store each piece's rank instead of a log score.
    Such ranks become log probabilities by Zipf's law: the piece of rank r
    has a probability in proportion to 1 / (r + 1).
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    numbers = range(model.get_piece_size())
    text_ids = [i for i in numbers if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    texts = {i: model.id_to_piece(i) for i in text_ids}
    if any(MARK in t.lstrip(MARK) or "\n" in t for t in texts.values()):
        raise ValueError("pieces that go on past the end of a word are not supported")
    scores = np.array([model.get_score(i) for i in numbers])
    if (scores[text_ids] == np.round(scores[text_ids])).all():
        ranks = -scores
        ranks[ranks >= 1e8] = len(numbers)  # user-defined pieces, which merging never reaches
        scores = -np.log((ranks + 1) * (1 / np.arange(1, len(numbers) + 1)).sum())
    decoded = [b""] * len(numbers)
    byte_ids = np.full(256, -1, np.int32)
    for i in numbers:
        if model.is_byte(i):
            byte_ids[int(model.id_to_piece(i)[3:-1], 16)] = i
            decoded[i] = bytes([int(model.id_to_piece(i)[3:-1], 16)])
        elif i in texts:
            decoded[i] = texts[i].replace(MARK, " ").encode()
    if (byte_ids < 0).any():
        raise ValueError("the model has no byte pieces")
    # The trie holds what pieces stand for, with spaces as spaces: a marker in a text is then an ordinary character.
    return Vocabulary(*build_trie({decoded[i]: i for i in text_ids}), scores, byte_ids, decoded)


def best_pieces(words: list[bytes], v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The best pieces of all words, one after another, and how many each word has."""
    data = np.frombuffer(b"".join(words) + b"\0", np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths)
    starts = ends - lengths
    size = len(data) - 1
    end_of = np.repeat(ends, lengths)
    begins = np.flatnonzero((data[:size] & 0xC0) != 0x80).astype(np.int32)  # where characters begin

    at, node, depth = begins, np.zeros(len(begins), np.int32), 0
    matches = []
    while len(at):
        inside = at + depth < end_of[at]
        at, node = at[inside], node[inside]
        after = np.maximum(v.base[node] + data[at + depth] + 1, 0)
        good = v.check[after] == node
        at, node, depth = at[good], after[good], depth + 1
        whole = v.piece[node] >= 0
        matches.append((at[whole], np.full(whole.sum(), depth, np.int32), v.piece[node[whole]]))
    # Characters without a piece of their own can be spelt in bytes.
    width = np.diff(begins, append=np.int32(size))
    width_at = np.zeros(size + 1, np.int32)
    width_at[begins] = width
    covered = np.zeros(size + 1, bool)
    for where, deep, _ in matches:
        covered[where[deep == width_at[where]]] = True
    bare = ~covered[begins]
    matches.append((begins[bare], width[bare], np.full(bare.sum(), -1, np.int32)))
    at, deep, piece = (np.concatenate(x) for x in zip(*matches, strict=True))

    # Viterbi: by offset within the word, all words at a time. Equal scores keep the shorter last piece.
    score = np.where(piece >= 0, v.scores[piece], v.scores.min() - UNKNOWN_COST)
    step = (at - np.repeat(starts, lengths)[at]) * 64 + deep
    # Sorting 16-bit keys takes numpy linear time; only words of a thousand bytes have larger ones.
    order = np.argsort(step.astype(np.uint16) if step.max(initial=0) < 1 << 16 else step, kind="stable")
    at, deep, piece, score, step = at[order], deep[order], piece[order], score[order], step[order]
    best, back, last = np.full(size + len(words) + 1, -np.inf), np.zeros(size + len(words) + 1, np.int64), np.zeros(size + len(words) + 1, np.int32)
    word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)[at]  # each word has one more position than bytes
    source, target = at + word, at + word + deep
    best[starts + np.arange(len(words))] = 0.0
    cuts = np.flatnonzero(np.diff(step, prepend=-1, append=-1))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        to, reached = target[a:b], best[source[a:b]] + score[a:b]
        better = reached > best[to]
        to = to[better]
        best[to], back[to], last[to] = reached[better], source[a:b][better], piece[a:b][better]

    # Walk back from the ends of all words at once.
    position, owner = ends + np.arange(len(words)), np.arange(len(words))
    first = starts + np.arange(len(words))
    chosen = np.full(len(best), -2, np.int32)
    while len(owner):
        going = position > first[owner]
        position, owner = position[going], owner[going]
        chosen[position] = last[position]
        position = back[position]
    place = np.flatnonzero(chosen > -2)
    found = chosen[place]
    owner = np.repeat(np.arange(len(words)), lengths + 1)[place]
    bare = np.flatnonzero(found < 0)
    if len(bare):
        repeat = np.ones(len(found), np.int64)
        repeat[bare] = place[bare] - back[place[bare]]
        heads = np.cumsum(repeat) - repeat
        spelt = np.repeat(found, repeat)
        for i in bare:
            begin = back[place[i]] - owner[i]
            spelt[heads[i] : heads[i] + repeat[i]] = v.byte_ids[data[begin : begin + repeat[i]]]
        owner, found = np.repeat(owner, repeat), spelt
    return found.astype(np.int32), np.bincount(owner, minlength=len(words))


class Encoder:
    """Encodes texts, remembering the pieces of the words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.pieces, self.starts, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The piece ids of each text. An empty text has none."""
        if len(self.known) > MOST_WORDS:
            self.forget()
        words = [WORDS.findall(" " + t) if t else [] for t in texts]
        new = list({w for ws in words for w in ws}.difference(self.known))
        if new:
            found, counts = best_pieces([w.encode() for w in new], self.vocabulary)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.starts = np.r_[self.starts, len(self.pieces) + np.cumsum(counts) - counts]
            self.counts = np.r_[self.counts, counts]
            self.pieces = np.r_[self.pieces, found]
        number = np.fromiter((self.known[w] for ws in words for w in ws), np.int64, sum(map(len, words)))
        counts = self.counts[number]
        ends = np.cumsum(counts)
        flat = self.pieces[np.repeat(self.starts[number] - ends + counts, counts) + np.arange(counts.sum())]
        bounds = np.r_[0, np.cumsum([len(ws) for ws in words])].astype(np.int64)
        return pa.ListArray.from_arrays(np.r_[0, ends][bounds].astype(np.int32), pa.array(flat))


def decode(pieces: np.ndarray, decoded: list[bytes]) -> str:
    """The text that piece ids stand for. Bytes that aren't UTF-8 become U+FFFD."""
    return b"".join([decoded[i] for i in pieces.tolist()])[1:].decode("utf-8", "replace")


def encode_texts(docs: DataFrame, path: str | None = None, check: bool = False) -> DataFrame:
    """Encode every whole text: doc_id, n_pieces and piece_ids; a null text has no pieces.

    With ``check``, the pieces are decoded again and ``restored`` tells
    whether that gives the text back.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(load_vocabulary(path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in steps(batches, limit=1 << 20):
            texts = batch.column("text").to_pylist()
            pieces = encoder.encode(texts)
            columns = [batch.column("doc_id"), pieces.value_lengths(), pieces]
            if check:
                flat, at = pieces.values.to_numpy(), pieces.offsets.to_numpy()
                columns.append(pa.array([decode(flat[a:b], shared.value.decoded) == t for t, a, b in zip(texts, at[:-1], at[1:], strict=True)], pa.bool_()))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_pieces", "piece_ids", "restored"][: len(columns)])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_pieces int, piece_ids array<int>" + ", restored boolean" * check
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(encode, schema)


def decode_texts(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """Turn piece_ids back into text: doc_id and text. Null or no pieces give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(load_vocabulary(path).decoded)

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [decode(np.array(p, np.int64), shared.value) for p in batch.column("piece_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    pieces = F.coalesce("piece_ids", F.array().cast("array<int>")).alias("piece_ids")
    return encoded.select("doc_id", pieces).mapInArrow(restore, f"doc_id {kind}, text string")


def corpus_pieces(spark, folder: str) -> DataFrame:
    """Piece ids of all documents, each checked by decoding it again."""
    return encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), check=True)
