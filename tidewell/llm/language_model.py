"""A word bigram model by deleted interpolation, learned from the corpus it scores.

The probability of a word mixes its relative frequency after the word before
it, its relative frequency anywhere, and a uniform share. How much each counts
depends on how often the word before was seen: contexts are put in buckets by
frequency, and each bucket's mixture weights are learned by
expectation-maximisation on held-out counts, from training texts whose counts
were deleted from the frequencies they are tested on.

Counts cover the whole corpus and never meet in one place. Each task packs its
texts in blocks, which list their distinct words and word pairs. Shards by hash
add up the blocks' counts and send back to each block the totals of just what
it listed. A pair that is common in a block thus travels once, not once for
each time it stands there.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.texts import WordHashes, hash_share, lower_words, mixed, steps, text_bytes, whole_text
from tidewell.session import cut_lineage

# Bytes of text in a block, and of text for each shard of the counts.
BLOCK_BYTES, SHARD_BYTES = 12 << 20, 16 << 20
END = 0x5EED
BUCKETS, ROUNDS = 32, 30
ROW = "block long, shard int, kind int, data binary"
TEXTS, WORDS, PAIRS, TOTALS = range(4)


def pack(*values) -> bytes:
    """Compress arrays and other values. The bytes of numbers are stored by place, as the high ones are mostly zero."""
    planes = [(v.dtype.str, v.view(np.uint8).reshape(len(v), -1).T.tobytes()) if isinstance(v, np.ndarray) and v.ndim == 1 and len(v) else v for v in values]
    raw = pickle.dumps(planes, protocol=5)
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def unpack(data: bytes) -> tuple:
    values = pickle.loads(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True))
    read = lambda kind, raw: np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()
    return tuple(read(*v) if isinstance(v, tuple) else v for v in values)


def row_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) if rows else [(), (), (), ()]
    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["block", "shard", "kind", "data"])


def word_pairs(sequence: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """A number for each token's pair with the token before it, and the distinct pairs. Number 0 is the end of a text."""
    before = np.r_[np.zeros(1, np.int64), sequence[:-1]]
    pairs, number = np.unique(before * n_words + sequence, return_inverse=True)
    return number, pairs


def pair_shards(pairs: np.ndarray, word_shards: np.ndarray, shards: int) -> np.ndarray:
    """The shard that counts each pair. It follows from the words' shards, so a block finds its answers without the keys."""
    before, word = word_shards[pairs // len(word_shards)], word_shards[pairs % len(word_shards)]
    return (mixed((before * shards + word).astype(np.uint64)) % np.uint64(shards)).astype(np.int64)


def list_blocks(docs: DataFrame, shards: int) -> DataFrame:
    """Pack texts in blocks: a row with the texts as word numbers, and rows of what is to be counted for each shard.

    ``docs`` has doc_id, text and part: 0 for texts to score only, 1 for
    training texts and 2 for training texts whose counts are held out.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for step, batch in enumerate(steps(batches, limit=BLOCK_BYTES)):
            block = (TaskContext.get().partitionId() << 32) + step
            numbers: dict[bytes, int] = {b" ": 0}
            sequence, lengths = [], []
            for text in text_bytes(batch):
                words = lower_words(text)
                sequence.append(np.array([numbers.setdefault(w, len(numbers)) for w in words] + [0], np.int32))
                lengths.append(len(words) + 1)
            sequence = np.concatenate(sequence)
            part = np.repeat(batch.column("part").to_numpy(), lengths)
            keys = hashes.of(list(numbers))
            keys[0] = END
            number, pairs = word_pairs(sequence, len(numbers))
            rows = [(block, block % shards, TEXTS, pack(batch.column("doc_id").to_pylist(), np.array(lengths), batch.column("part").to_numpy(), sequence, len(numbers), shards))]
            # A shard's keys grow no more numerous with the corpus, so six bytes tell its pairs apart.
            pair_keys = mixed(keys[pairs // len(numbers)] * np.uint64(0x100000001B3) + keys[pairs % len(numbers)])
            pair_keys = np.ascontiguousarray(pair_keys.view(np.uint8).reshape(-1, 8)[:, :6])
            keys = mixed(keys)
            word_shards = (keys % np.uint64(shards)).astype(np.int64)
            for kind, ids, own, shard in ((WORDS, sequence, keys, word_shards), (PAIRS, number, pair_keys, pair_shards(pairs, word_shards, shards))):
                counts = [np.bincount(ids[part == p], minlength=len(own)).astype(np.uint32) for p in (1, 2)]
                order = np.argsort(shard, kind="stable")
                # Only shards that the block has words for, so its work doesn't grow with their number.
                present, starts = np.unique(shard[order], return_index=True)
                for s, at in zip(present.tolist(), np.split(order, starts[1:]), strict=True):
                    places = [at.astype(np.uint32)] if kind == WORDS else []
                    rows.append((block, s, kind, pack(own[at], counts[0][at], counts[1][at], *places)))
            yield row_batch(rows)

    return docs.mapInArrow(build, ROW)


def add_up(rows: pa.Table) -> pa.Table:
    """Total the counts of one shard and answer each block; texts pass through."""
    out = []
    blocks, kinds, data = rows["block"].to_pylist(), rows["kind"].to_pylist(), rows["data"]
    shard = rows["shard"][0].as_py()
    for kind in (WORDS, PAIRS):
        asked = [i for i, k in enumerate(kinds) if k == kind]
        if not asked:
            continue
        lists = [unpack(data[i].as_py()) for i in asked]
        keys = np.concatenate([x[0] for x in lists])
        if kind == PAIRS:
            keys = np.pad(keys, ((0, 0), (0, 2))).view(np.uint64).ravel()
        keys, where = np.unique(keys, return_inverse=True)
        totals = [np.bincount(where, np.concatenate([x[p] for x in lists]), len(keys)).astype(np.uint32 if kind == PAIRS else np.uint64) for p in (1, 2)]
        start = 0
        for i, x in zip(asked, lists, strict=True):
            mine = where[start : start + len(x[0])]
            start += len(x[0])
            out.append((blocks[i], shard, kind, pack(totals[0][mine], totals[1][mine], *x[3:])))
        if kind == WORDS:
            out.append((-1, shard, TOTALS, pack(int(totals[0].sum()), int(totals[1].sum()), int(np.count_nonzero(totals[0] + totals[1])))))
    out += [(blocks[i], shard, TEXTS, data[i].as_py()) for i, k in enumerate(kinds) if k == TEXTS]
    return pa.Table.from_batches([row_batch(out)])


def join_answers(rows: pa.Table) -> pa.Table:
    """One row for each block: its texts with the totals of its words and pairs. Block -1 has the corpus totals."""
    block, kinds, data = rows["block"][0].as_py(), rows["kind"].to_pylist(), rows["data"]
    if block == -1:
        totals = [unpack(x.as_py()) for x in data]
        return pa.Table.from_batches([row_batch([(-1, 0, TOTALS, pack(*map(sum, zip(*totals, strict=True))))])])
    ids, lengths, part, sequence, n_words, shards = unpack(data[kinds.index(TEXTS)].as_py())
    found = {k: {s: unpack(x.as_py()) for s, x, kind in zip(rows["shard"].to_pylist(), data, kinds, strict=True) if kind == k} for k in (WORDS, PAIRS)}
    word_shards = np.zeros(n_words, np.int64)
    for s, (_, _, at) in found[WORDS].items():
        word_shards[at] = s
    _, pairs = word_pairs(sequence, n_words)
    answers = []
    for kind, shard in ((WORDS, word_shards), (PAIRS, pair_shards(pairs, word_shards, shards))):
        order = np.argsort(shard, kind="stable")
        for p in (0, 1):
            total = np.zeros(len(order), found[kind][shard[0]][p].dtype)
            total[order] = np.concatenate([found[kind][s][p] for s in sorted(found[kind])])
            answers.append(total)
    texts = (ids, lengths, part, sequence, n_words)
    return pa.Table.from_batches([row_batch([(block, 0, TEXTS, pack(*texts, *answers))])])


def bucket_of(context: np.ndarray) -> np.ndarray:
    """Contexts by frequency: 0 for unseen ones, then one bucket for each power of two."""
    return np.minimum(np.frexp(context.astype(np.float64))[1], BUCKETS - 1)


def held_out_counts(blocks: DataFrame, trained: int) -> DataFrame:
    """Held-out tokens by context bucket and by their two relative frequencies, in steps of a quarter octave."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("data"):
                _, lengths, part, sequence, n_words, words, _, pairs, _ = unpack(data.as_py())
                number, _ = word_pairs(sequence, n_words)
                held = np.repeat(part, lengths) == 2
                before = np.r_[0, sequence[:-1]][held]
                context = words[before].astype(np.float64)
                step = lambda count, of: np.where(count > 0, np.round(4 * np.log2(np.maximum(count, 1) / np.maximum(of, 1))), 1).astype(np.int64)
                cells = np.stack([bucket_of(context), step(pairs[number[held]], context), step(words[sequence[held]].astype(np.float64), trained)])
                distinct, n = np.unique(cells, axis=1, return_counts=True)
                yield pa.RecordBatch.from_arrays([*map(pa.array, distinct), pa.array(n)], ["bucket", "after", "alone", "n"])

    return blocks.select("data").mapInArrow(collect, "bucket long, after long, alone long, n long").groupBy("bucket", "after", "alone").agg(F.sum("n").alias("n"))


def mixture_weights(cells: np.ndarray, words: int) -> np.ndarray:
    """Expectation-maximisation of each bucket's weights of pair frequency, word frequency and uniform share.

    ``cells`` has rows of bucket, quarter octaves of both frequencies (1 for
    never seen) and the number of tokens. A bucket without tokens has the
    weights of all buckets together; without held-out tokens they are equal.
    """
    chance = np.stack([np.where(cells[:, k] > 0, 0.0, 2.0 ** (cells[:, k] / 4)) for k in (1, 2)] + [np.full(len(cells), 1 / (words + 1))], axis=1)

    def learn(p: np.ndarray, n: np.ndarray) -> np.ndarray:
        weights = np.full(3, 1 / 3)
        for _ in range(ROUNDS if len(n) else 0):
            shares = p * weights
            weights = (shares / shares.sum(axis=1, keepdims=True) * n[:, None]).sum(axis=0) + [0, 0, 1e-3]
            weights /= weights.sum()
        return weights

    every = learn(chance, cells[:, 3])
    return np.stack([learn(chance[own], cells[own, 3]) if (own := cells[:, 0] == b).any() else every for b in range(BUCKETS)])


def score_blocks(blocks: DataFrame, weights: np.ndarray, tokens: int, words: int, id_type: str) -> DataFrame:
    """Score the texts of each block."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("data"):
                ids, lengths, _, sequence, n_words, *counts = unpack(data.as_py())
                number, _ = word_pairs(sequence, n_words)
                alone, after = ((counts[k].astype(np.float64) + counts[k + 1]) for k in (0, 2))
                count = alone[sequence]
                context = alone[np.r_[0, sequence[:-1]]]
                share = weights[bucket_of(context)]
                chance = share[:, 0] * after[number] / np.maximum(context, 1) + share[:, 1] * count / max(tokens, 1) + share[:, 2] / (words + 1)
                starts = np.cumsum(lengths) - lengths
                total = lambda x: np.add.reduceat(x, starts)
                columns = [lengths, total((count > 0).astype(np.int64)), total(np.log10((count + 1) / (tokens + words + 1))), total(np.log10(chance))]
                yield pa.RecordBatch.from_arrays([pa.array(ids), *map(pa.array, columns)], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return blocks.select("data").mapInArrow(score, f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double")


def language_model_scores(docs: DataFrame, held_out: int = 2, parts: int = 7) -> DataFrame:
    """Score every whole text by a model of the documents outside the held-out fold.

    Tokens are the words, A-Z lower-cased, and one end. Returns doc_id,
    held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (a word model with one added to each count) and score, both as
    log10 probabilities of the text. A null text counts as empty and has just
    its end. Without training texts all words are equally unlikely.
    """
    fold = hash_share(F.col("doc_id"), parts) == held_out
    part = F.when(fold, 0).when(F.pmod(F.xxhash64("doc_id", F.lit("tuning")), F.lit(10)) == 0, 2).otherwise(1).cast("int")
    texts = docs.select("doc_id", whole_text().alias("text"), part.alias("part"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    listed = list_blocks(texts, 1 + size // SHARD_BYTES)
    joined = cut_lineage(listed.groupBy("shard").applyInArrow(add_up, ROW).groupBy("block").applyInArrow(join_answers, ROW))
    totals = joined.where("block = -1").first()
    trained, tuned, words = unpack(totals["data"]) if totals else (0, 0, 0)
    blocks = joined.where("block >= 0")
    cells = held_out_counts(blocks, trained).toPandas().to_numpy(np.int64)  # a few thousand steps of frequency
    kind = docs.schema["doc_id"].dataType.simpleString()
    scores = score_blocks(blocks, mixture_weights(cells, words), trained + tuned, words, kind)
    return scores.select(
        "doc_id", fold.alias("held_out"), "n_tokens", "n_known", F.lit(trained + tuned).cast("long").alias("train_tokens"), "base_score", "score"
    )


def corpus_scores(spark, folder: str) -> DataFrame:
    """Language-model scores of all documents."""
    return language_model_scores(spark.read.parquet(f"{folder}/documents.parquet"))
