"""Similarity join of documents by the Jaccard similarity of their word shingles.

Each document is a set of shingle hashes. Two sets as similar as asked for must
share tokens near the start of a common order, so only a prefix of each set is
indexed. Tokens of rare classes come first and are indexed one by one. Frequent
tokens would put unrelated documents together, so they are indexed in pairs,
for which the prefix is extended: a set misses few tokens of a similar one, so
some group of the prefix keeps two. The groups are cut small by a second hash to keep the
number of pairs in proportion to the set.

Documents that meet in the index are compared by small parity bitmaps, whose
distance never exceeds the sets' true difference. What remains close forms
families. Each set is sent to its family, where the exact similarity is
computed. To count each document's links, all pairs of a family are compared.
For the groups alone, links are searched breadth first, so a family of n copies
costs about n comparisons.

All tables here grow with the corpus. Joins are hinted to merge, as tables just
small enough to broadcast would pile up in the driver's memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.components import components
from tidewell.llm.texts import WordHashes, lower_words, mixed, steps, text_bytes, whole_text
from tidewell.session import cut_lineage

# Token classes come from a table of counts by hashed token. It only affects speed: any table gives the same links.
CELL_BITS, SEGMENTS = 20, 64
# Least bits of a parity bitmap; a larger set has at least as many bits as tokens, so that bitmaps of unrelated sets differ.
BITMAP = 1024
# Bits of the table that spares most texts outside all families the shuffle.
MEMBER_BITS = 1 << 23
# Buckets of up to this many sets are compared pair by pair, larger ones breadth first.
SMALL_BUCKET = 16
# Sets of usual size in one part of a bucket or family. Larger ones are compared part by part, each two parts in a task of their own.
PART = 4096


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct shingles of a text's word hashes; shorter texts are one shingle, wordless ones have none."""
    n = max(1, len(words) - size + 1) if len(words) else 0
    total = np.zeros(n, np.uint64)
    for j in range(min(size, len(words))):
        total = total * np.uint64(0x100000001B3) + words[j : j + n]
    return np.unique(mixed(total))


def frequent_cells(docs: DataFrame, size: int) -> np.ndarray:
    """For each cell of hashed tokens, whether it holds far more than its share of all tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, hashes = np.zeros(1 << CELL_BITS, np.int64), WordHashes()
        for batch in steps(batches):
            sets = [shingle_set(hashes.of(lower_words(t)), size) for t in text_bytes(batch)]
            cells += np.bincount((np.concatenate(sets) >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=len(cells))
        parts = [p.tobytes() for p in cells.astype(np.uint32).reshape(SEGMENTS, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(SEGMENTS), pa.int32()), pa.array(parts, pa.binary())], ["segment", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), np.uint32).astype(np.int64) for c in rows["counts"])
        return pa.table({"segment": rows["segment"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    counted = docs.select(whole_text().alias("text")).mapInArrow(count, "segment int, counts binary")
    rows = sorted(counted.groupBy("segment").applyInArrow(add, "segment int, counts binary").collect())  # 8 MB in all
    cells = np.concatenate([np.frombuffer(r[1], np.int64) for r in rows]) if rows else np.zeros(1 << CELL_BITS, np.int64)
    return cells > 2 * cells.mean() + 50


def signatures(tokens: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """What a set is indexed by. Sets at least ``percent`` alike that aren't equal share one of these."""
    n = len(tokens)
    misses = n - -(-percent * n // 100)
    if not misses and 100 * n // percent == n:
        return tokens[:0]  # only equal sets are so similar; otherwise a larger set may hold all of this one
    often = frequent[(tokens >> np.uint64(64 - CELL_BITS)).astype(np.int64)]
    rare = tokens[~often][: misses + 1]
    if len(rare) > misses:
        return rare
    out, common = [rare], tokens[often]
    # Similar sets differ in size by a little: both are indexed under the size class of the larger.
    for band in {n.bit_length(), (100 * n // percent).bit_length()}:
        groups = max(1, (1 << (band - 1)) * (100 - percent) // 200)
        group = (mixed(common) % np.uint64(groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        again = np.zeros(len(common), np.int64)  # 0 for the first token of its group, which doesn't make a pair yet
        again[order[1:]] = group[order[1:]] == group[order[:-1]]
        end = np.searchsorted(np.cumsum(again), misses + 1 - len(rare)) + 1
        inside = order[order < end]
        apart = 1
        while len(inside) > apart:
            pair = group[inside[apart:]] == group[inside[:-apart]]
            if not pair.any():
                break
            a, b = common[inside[:-apart][pair]], common[inside[apart:][pair]]
            out.append(mixed(a * np.uint64(31) + b + np.uint64(band)))
            apart += 1
    return np.unique(np.concatenate(out))


def describe(docs: DataFrame, size: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """For each document its set's size, digest, parity bitmap and signatures."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in steps(batches):
            sizes, keys, bitmaps, signs = [], [], [], []
            for text in text_bytes(batch):
                tokens = shingle_set(hashes.of(lower_words(text)), size)
                sizes.append(len(tokens))
                keys.append(hashlib.blake2b(tokens.tobytes(), digest_size=16).digest())
                width = max(BITMAP, 1 << (len(tokens) - 1).bit_length())
                bits = np.bincount((tokens % np.uint64(width)).astype(np.int64), minlength=width) & 1
                bitmaps.append(np.packbits(bits.astype(np.uint8)).view(np.int64))
                signs.append(signatures(tokens, shared.value, percent).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bitmaps, pa.list_(pa.int64())), pa.array(signs, pa.list_(pa.int64()))],
                ["doc_id", "n", "key", "bitmap", "signs"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(build, f"doc_id {kind}, n long, key binary, bitmap array<long>, signs array<long>")


def most_apart(a, b, percent: int):
    """How many tokens two sets of these sizes may differ in."""
    return (100 - percent) * (a + b) // (100 + percent)


def folded(bitmaps: np.ndarray, longs: int) -> np.ndarray:
    """Parity bitmaps, a row each, of the same sets with fewer bits."""
    return np.bitwise_xor.reduce(bitmaps.reshape(len(bitmaps), -1, longs), axis=1)


def part_count() -> Column:
    """Into how many parts the sets of a group are split, by their number and sizes (column n)."""
    return F.ceil(F.sum(F.greatest("n", F.lit(BITMAP))) / (PART * BITMAP)).cast("int")


def part_of(parts: Column) -> Column:
    """The part that the set ``rep`` belongs to."""
    return F.pmod(F.xxhash64("rep"), parts).cast("int")


def tiles(parts: Column) -> Column:
    """The pairs of parts that the set ``rep`` is compared in: its own part with itself and with every other."""
    part = part_of(parts)
    return F.transform(F.sequence(F.lit(0), parts - 1), lambda i: F.struct(F.least(i, part).alias("low"), F.greatest(i, part).alias("high")))


def near_in_bucket(percent: int):
    """Connect the close bitmaps of a large bucket breadth first: a tree for each group, not all its pairs."""

    def connect(rows: pa.Table) -> pa.Table:
        held = rows["bitmap"].combine_chunks()
        widths = held.value_lengths().to_numpy()
        order = np.argsort(-widths, kind="stable")  # widest first, so that those at least so wide are the first rows
        ids, sizes, starts = rows["rep"].to_numpy()[order], rows["n"].to_numpy()[order], (np.cumsum(widths) - widths)[order]
        widths = widths[order]
        # Unsigned, as bitwise_count takes the absolute value of signed numbers.
        flat = held.flatten().to_numpy().view(np.uint64)
        bitmaps = {w: flat[starts[widths == w][:, None] + np.arange(w)] for w in np.unique(widths)}
        narrow = {w: np.concatenate([folded(bitmaps[v], w) for v in sorted(bitmaps, reverse=True) if v >= w]) for w in bitmaps}
        left, found, queue = np.arange(len(ids)), [], []
        while len(left):
            if not queue:
                queue, left = [left[0]], left[1:]
            at = queue.pop()
            near = np.minimum(sizes[left], sizes[at]) * 100 >= np.maximum(sizes[left], sizes[at]) * percent
            if near.any():
                fit = left[near]
                bits = narrow[min(widths[fit].min(), widths[at])]
                near[near] = np.bitwise_count(bits[fit] ^ bits[at]).sum(axis=1) <= most_apart(sizes[fit], sizes[at], percent)
            queue += list(left[near])
            found += [(ids[at], ids[i]) for i in left[near]]
            left = left[~near]
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return connect


def close_sets(reps: DataFrame, percent: int) -> DataFrame:
    """Links between sets that share a signature and have close bitmaps; all truly similar sets are connected by them."""
    signs = reps.select("rep", "n", F.explode("signs").alias("sign"))
    shared = signs.groupBy("sign").agg(F.count(F.lit(1)).alias("members"), part_count().alias("parts")).where("members > 1")
    meeting = cut_lineage(signs.join(shared.hint("merge"), "sign"))
    small = meeting.where(F.col("members") <= SMALL_BUCKET)
    other = small.select("sign", F.col("rep").alias("b"), F.col("n").alias("n_b"))
    sized = F.least("n", "n_b") * 100 >= F.greatest("n", "n_b") * percent
    pairs = small.join(other.hint("merge"), "sign").where((F.col("rep") < F.col("b")) & sized).select(F.col("rep").alias("a"), "b").distinct()
    side = lambda x: reps.select(F.col("rep").alias(x), F.col("n").alias(f"n_{x}"), F.col("bitmap").alias(f"bits_{x}"))
    # Sizes so close differ in bitmap width by one fold at most.
    fold = lambda x, y: f"if(size({x}) > size({y}), zip_with(slice({x}, 1, size({y})), slice({x}, size({y}) + 1, size({y})), (p, q) -> p ^ q), {x})"
    apart = F.expr(f"aggregate(zip_with({fold('bits_a', 'bits_b')}, {fold('bits_b', 'bits_a')}, (p, q) -> bit_count(p ^ q)), 0, (t, x) -> t + x)")
    near = pairs.join(side("a").hint("merge"), "a").join(side("b").hint("merge"), "b").where(apart * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent))
    large = meeting.where(F.col("members") > SMALL_BUCKET).select("sign", "rep", "parts").join(reps.select("rep", "n", "bitmap").hint("merge"), "rep")
    spread = large.select("sign", "rep", "n", "bitmap", F.explode(tiles(F.col("parts"))).alias("tile"))
    return near.select("a", "b").unionByName(spread.groupBy("sign", "tile").applyInArrow(near_in_bucket(percent), "a long, b long")).distinct()


def verify(percent: int, counted: bool):
    """Exact links within a tile of a family: a tree for each group and, if ``counted``, each set's number of links.

    A tree's link is a row a, b. A row with a = b holds the set's links to other sets in ``links``, weighted by their
    copies. A tile of two parts compares only sets of different parts, so each pair counts once in its family.
    """

    def link(rows: pa.Table) -> pa.Table:
        tokens = rows["tokens"].to_pylist()
        sizes, part = np.array([len(t) // 8 for t in tokens]), rows["part"].to_numpy()
        order = np.lexsort((sizes, part))  # sets of a part and of similar size stand together
        ids, copies, sizes, part = rows["rep"].to_numpy()[order], rows["copies"].to_numpy()[order], sizes[order], part[order]
        _, flat = np.unique(np.frombuffer(b"".join([tokens[i] for i in order]), np.uint64), return_inverse=True)
        starts = np.r_[0, np.cumsum(sizes)]
        mark = np.zeros(flat.max(initial=0) + 1, np.int32)
        tile = rows["tile"][0].as_py()
        fresh, links, found = np.ones(len(ids), bool), np.zeros(len(ids), np.int64), []
        for root in range(len(ids)):
            queue = [root] if fresh[root] else []
            fresh[root] = False
            while queue:
                at = queue.pop()
                n = sizes[at]
                other = tile["low"] + tile["high"] - part[at]
                first, last = np.searchsorted(part, [other, other + 1])
                low, high = first + np.searchsorted(sizes[first:last], [-(-percent * n // 100), 100 * n // percent + 1])
                near = np.arange(low, high) if counted else low + np.flatnonzero(fresh[low:high])
                if not len(near):
                    continue
                mine = flat[starts[at] : starts[at + 1]]
                mark[mine] = 1
                if counted:
                    both = np.add.reduceat(mark[flat[starts[low] : starts[high]]], starts[low:high] - starts[low])
                else:
                    both = np.array([np.count_nonzero(mark[flat[starts[i] : starts[i + 1]]]) for i in near])
                mark[mine] = 0
                near = near[(both * 100 >= percent * (sizes[near] + n - both)) & (near != at)]
                links[at] = copies[near].sum()
                new = near[fresh[near]]
                fresh[new] = False
                queue += new.tolist()
                found += [(ids[at], ids[i], 0) for i in new]
        if counted:
            found += [(ids[i], ids[i], links[i]) for i in np.flatnonzero(links)]
        a, b, n = zip(*found, strict=True) if found else ((), (), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "links": pa.array(n, pa.int64())})

    return link


def token_sets(docs: DataFrame, members: DataFrame, size: int) -> DataFrame:
    """The packed shingle sets of the documents in ``members`` (rep, family and more), each set once however often its row is repeated.

    Some others are built too, which a join then drops.
    """
    slot = F.pmod(F.xxhash64("rep"), F.lit(MEMBER_BITS)) + 1
    bits = members.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    table = np.zeros((MEMBER_BITS // 32768 + 1, 4096), np.uint8)
    for part, held in bits.collect():  # at most MEMBER_BITS in all
        table[part - 1] = np.frombuffer(held, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            slots = batch.column("slot").to_numpy() - 1  # Spark numbers bitmap positions from 1
            held = shared.value[slots // 32768, slots % 32768 // 8] >> (slots % 8) & 1
            for found in steps([batch.filter(pa.array(held.astype(bool)))]):
                sets = [shingle_set(hashes.of(lower_words(t)), size).tobytes() for t in text_bytes(found)]
                yield pa.RecordBatch.from_arrays([found.column("doc_id"), pa.array(sets, pa.binary())], ["rep", "tokens"])

    placed = docs.where("doc_id is not null").select("doc_id", "text", (F.pmod(F.xxhash64("doc_id"), F.lit(MEMBER_BITS)) + 1).alias("slot"))
    return placed.mapInArrow(build, "rep long, tokens binary").join(members.hint("merge"), "rep").dropDuplicates(["rep", "tokens"])


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, counted: bool = False) -> DataFrame:
    """Group documents connected by links of at least ``percent`` % Jaccard similarity.

    Returns a row per input row: doc_id, n_shingles, component_id (the
    smallest doc_id reachable by links, itself included) and copies (rows with
    the same set). With ``counted`` there is a column links too: the other rows
    at least so similar, copies included. It takes comparing all pairs of a
    family, which grows with the square of the family's size.
    Words are split at ASCII white space, A-Z lower-cased. A null text counts
    as empty; documents without words link with nothing. doc_id must be a
    whole number; rows with a null one are grouped by themselves. Rows with the
    same doc_id are one document, which links by any of its texts.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    described = cut_lineage(describe(texts, words, percent, frequent_cells(texts, words)))
    known = described.where("n > 0 and doc_id is not null")
    reps = cut_lineage(
        known.groupBy("key").agg(F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in ("n", "bitmap", "signs")])
    )
    families = components(close_sets(reps, percent))
    members = families.select(F.col("node").alias("rep"), F.col("component").alias("family")).join(reps.select("rep", "n", "copies").hint("merge"), "rep")
    parts = members.groupBy("family").agg(part_count().alias("parts"))
    sets = token_sets(texts, members.drop("n"), words)
    # Each part of a family meets every other part once; a family of one part is one group.
    spread = sets.join(parts.hint("merge"), "family").select(
        "rep", "family", "tokens", "copies", part_of(F.col("parts")).alias("part"), F.explode(tiles(F.col("parts"))).alias("tile")
    )
    links = cut_lineage(spread.groupBy("family", "tile").applyInArrow(verify(percent, counted), "a long, b long, links long"))
    found = components(links.where("a != b")).select(F.col("node").alias("rep"), "component")
    others = links.where("a = b").groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("others"))
    placed = reps.join(found.hint("merge"), "rep", "left").join(others.hint("merge"), "rep", "left").select(
        "key", "copies", F.coalesce("component", "rep").alias("component"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    grouped = described.join(placed.hint("merge"), (described["key"] == placed["key"]) & (described["n"] > 0) & described["doc_id"].isNotNull(), "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("copies"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"),
    )
    return grouped if counted else grouped.drop("links")


def drop_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, the document with the smallest doc_id stays."""
    gone = similar_documents(docs, words, percent).where("component_id != doc_id").select(F.col("doc_id").alias("gone_id"))
    return docs.join(gone.hint("merge"), docs["doc_id"] == gone["gone_id"], "left_anti")


def corpus_near_groups(spark, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"), words=3, percent=90)
