"""Mix sources to target weights by a low-discrepancy schedule.

Slot i of the mix holds the point frac(i * golden ratio). The points fill the
unit interval evenly from the start, so mapping them through the sources'
cumulative targets keeps every prefix of the mix near the wanted shares. The
r-th slot of a source takes the r-th block of that source's shuffled word
stream. Blocks have the same number of words, but a source's last one ends where
its target is met. A stream that runs out starts again, up to three times. Only
DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.llm.texts import WORD, whole_text
from tidewell.session import cut_lineage

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
# A mix has about this many slots at least, and blocks have this many words at most.
LEAST_SLOTS, BLOCK_WORDS = 100_000, 4096
# 2^32 divided by the golden ratio, made odd: multiples of it, modulo 2^32, are the schedule's points.
GOLDEN, POINTS = 2654435769, 1 << 32
SPAN, CELLS = 1 << 16, 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, passes: int = MOST_PASSES) -> DataFrame:
    """Words to take from each source (columns source and size in ``sizes``).

    Sources in code-point order, null last, get the weights in turn. They
    share the total size by weight; nobody gets more than ``passes`` times
    its size, and what is left over goes to the others by weight.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumns(
        {"place": F.row_number().over(every), "cap": F.col("source_size") * passes}
    )
    weighed = ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1))
    # Sources fill up in the order of cap / weight. The level is what a unit of weight gets once the full ones are out.
    fill = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    whole = fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    level = left / F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    filled = weighed.withColumn("level", level).withColumn("level", F.max("level").over(whole))
    target = F.least(F.col("cap").cast("double"), F.col("weight") * F.col("level"))
    return filled.withColumn("target", target).withColumn(
        "upto", F.sum("target").over(every.rowsBetween(Window.unboundedPreceding, 0))
    ).select("source", "place", "source_size", "target", (F.col("upto") - F.col("target")).alias("from"), "upto")


def schedule(targets: DataFrame, slots: int, total: int, block: int) -> DataFrame:
    """Order the blocks of all sources: columns place (of the source), slot and turn (0, 1, ... within the source).

    Each source has as many turns as blocks of ``block`` words cover its
    target. Turns that its points among ``slots`` slots don't reach share a
    slot with another source, spread over the mix by the source's position.
    """
    spark = targets.sparkSession
    cell = lambda x: F.least(F.floor(x / total * CELLS), F.lit(CELLS - 1)).cast("int")
    bounds = targets.where("target > 0").select(
        "place", "from", "upto", F.explode(F.sequence(cell(F.col("from")), cell(F.col("upto")))).alias("cell")
    )
    point = (F.pmod(F.col("id"), F.lit(1 << 31)) * GOLDEN).bitwiseAND(F.lit(POINTS - 1)) / POINTS * total
    points = spark.range(slots).select(F.col("id").alias("slot"), point.alias("point")).withColumn("cell", cell(F.col("point")))
    placed = points.join(bounds, "cell").where("point >= from and point < upto").select("place", "slot", (F.col("slot") / SPAN).cast("long").alias("span"))
    # Turns are counted within spans of slots; a small table of counts per span joins them up.
    w = Window.partitionBy("place").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = placed.groupBy("place", "span").count().select("place", "span", F.coalesce(F.sum("count").over(w), F.lit(0)).alias("earlier"))
    within = F.row_number().over(Window.partitionBy("place", "span").orderBy("slot")) - 1
    dealt = cut_lineage(placed.withColumn("turn", within).join(spans, ["place", "span"]).select("place", "slot", (F.col("turn") + F.col("earlier")).alias("turn")))
    wanted = targets.select("place", "from", F.ceil(F.round("target") / block).alias("turns"))
    reached = dealt.groupBy("place").agg(F.count(F.lit(1)).alias("held"), F.max("slot").alias("last"))
    lacking = wanted.join(reached, "place", "left").fillna(0, ["held", "last"]).where("held < turns").select(
        "place", "from", "turns", "last", F.explode(F.sequence("held", F.col("turns") - 1)).alias("turn")
    )
    slot = F.greatest("last", F.floor((F.col("turn") + F.col("from") / total) * slots / F.col("turns")))
    return dealt.join(wanted, "place").where("turn < turns").select("place", "slot", "turn").unionByName(lacking.select("place", slot.alias("slot"), "turn"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, passes: int = MOST_PASSES) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns a row per input row: doc_id, size (words), source, source_size,
    target (of the source), taken, slots (where in the mix the document starts,
    for each time it is taken) and first_slot (the first of them, null if there
    is none). A null text has size 0, and documents
    without words are never taken. A null source is a source of its own.
    Documents are shuffled by a hash of their id, so reruns agree.
    """
    spark = docs.sparkSession
    shuffled = F.xxhash64("doc_id", F.lit("mix"))
    sized = cut_lineage(
        docs.select("doc_id", "source", F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("size"), shuffled.alias("draw"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    targets = cut_lineage(source_targets(sized, weights, passes))
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    block = max(1, min(BLOCK_WORDS, total // LEAST_SLOTS))
    plan = schedule(targets, -(-total // block), max(total, 1), block)

    # A document's start in its source's stream: words of earlier parts of the stream, then of earlier documents in its part.
    known = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select(
        "row", "doc_id", "size", sized["source"], "place", "source_size", "target", "draw", F.shiftright("draw", 52).alias("part")
    )
    earlier = lambda w: F.coalesce(F.sum("size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = known.groupBy("place", "part").agg(F.sum("size").alias("size"))
    parts = parts.select("place", "part", earlier(Window.partitionBy("place").orderBy("part")).alias("part_start"))
    inside = earlier(Window.partitionBy("place", "part").orderBy("draw", "row"))
    streamed = known.withColumn("start", inside).join(parts, ["place", "part"]).withColumn("start", F.col("start") + F.col("part_start"))

    # A stream starts again after its end, up to the target. A document's words lie in one block or several.
    wanted, size = F.round("target").cast("long"), F.greatest("size", F.lit(1))
    again = F.least(F.lit(passes - 1), F.floor((wanted - 1 - F.col("start")) / F.greatest("source_size", F.lit(1))))
    begun = streamed.withColumn("pass", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), again)))).withColumn("begin", F.col("start") + F.col("pass") * F.col("source_size"))
    turn = lambda word: F.floor(word / block)
    first = turn(F.col("begin"))
    pieces = begun.withColumn("turn", F.explode(F.sequence(first, F.greatest(first, turn(F.least(F.col("begin") + size, wanted) - 1)))))
    end = F.least(F.col("begin") + F.col("size"), (F.col("turn") + 1) * block, wanted)
    words = F.when(F.col("slot").isNotNull(), F.greatest(F.lit(0), end - F.greatest("begin", F.col("turn") * block))).otherwise(0)
    dealt = pieces.join(plan, ["place", "turn"], "left").withColumn("words", words)
    slots = [F.min(F.when((F.col("pass") == p) & (F.col("words") > 0), F.col("slot"))) for p in range(passes)]
    taken = dealt.groupBy("row", "doc_id", "size", "source", "source_size", "target").agg(F.sum("words").alias("taken"), F.array_compact(F.array(*slots)).alias("slots"))
    return taken.select("doc_id", "size", "source", "source_size", "target", "taken", F.array_min("slots").alias("first_slot"), "slots")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents, in the order of the schedule.

    Each row of ``docs`` comes as often as the mix takes its words, rounded to
    whole documents, and each time at its place in the schedule. Rows that
    repeat a doc_id are taken alike.
    """
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    taken = mix(docs).where("size > 0").select(F.col("doc_id").alias("taken_id"), F.slice("slots", F.lit(1), copies).alias("slots"))
    taken = taken.groupBy("taken_id").agg(F.max("slots").alias("slots")).where("size(slots) > 0")
    # The row is packed, so that its columns can have any names.
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    placed = docs.join(taken, docs["doc_id"].eqNullSafe(taken["taken_id"])).select(row, "taken_id", F.explode(taken["slots"]).alias("slot"))
    return placed.repartitionByRange("slot").sortWithinPartitions("slot", "taken_id").select("row.*")


def corpus_mix(spark, folder: str) -> DataFrame:
    """The mix over all documents."""
    return mix(spark.read.parquet(f"{folder}/documents.parquet"))
