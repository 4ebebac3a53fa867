"""URL filter: rules first, then trust that spreads over the links between hosts.

Hosts whose pages the allow rules accept are trusted seeds, hosts whose pages
the block rules reject are blocked seeds. Personalised PageRank carries trust
from the trusted seeds along host links; the same walk on reversed links
carries distrust from the blocked seeds to the hosts that link to them. A host
with more distrust than trust is blocked. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.texts import ascii_lower
from tidewell.session import cut_lineage

# (verdict, host, path prefix): a rule fits its host and all subdomains.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# The walk ends when a round adds less than TOLERANCE to the scores, which add up to 1 for each kind at most.
DAMPING, TOLERANCE = 0.85, 1e-4
# Scores are stored after so many rounds. A task takes this many links at least, so that a small graph isn't cut into tiny files.
ROUNDS_A_JOB, TASK_LINKS = 8, 1_000_000
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, PARTS, 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for a null url or one without ``://``."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def first_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest fitting rule as a struct (rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts with their number: from, to, links.

    They come from absolute links in the pages. Each host is also tied both
    ways to the domain one level above it, as its owner answers for both.
    """
    found = F.regexp_extract_all("html", F.lit(r"""(?i)(?:href|src)\s*=\s*["']?((?:[a-z]+:)?//[^"'\s>]+)"""), F.lit(1))
    absolute = pages.select("host", F.explode(found).alias("url")).select(
        F.col("host").alias("from"), host_of(F.when(F.col("url").startswith("//"), F.concat(F.lit("http:"), "url")).otherwise(F.col("url"))).alias("to")
    )
    hosts = pages.groupBy("host").agg(F.count(F.lit(1)).alias("links"))
    above = hosts.select("host", F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1).alias("domain"), "links").where("domain != ''")
    owned = above.select(F.col("host").alias("from"), F.col("domain").alias("to"), "links").unionByName(
        above.select(F.col("domain").alias("from"), F.col("host").alias("to"), "links")
    )
    counted = absolute.groupBy("from", "to").agg(F.count(F.lit(1)).alias("links")).unionByName(owned)
    return counted.where("from != to and from != '' and to != ''").groupBy("from", "to").agg(F.sum("links").alias("links"))


def spread(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank of several kinds at once: host, kind and score.

    ``links`` holds kind, from, to and links, ``seeds`` holds kind, host and
    weight. A round passes on only what the last one added (``fresh``), and
    rounds go on until no new host is reached and less than ``tolerance`` is
    added. A round is a join and an aggregate that Spark sums up before the
    shuffle, so a host with many links doesn't meet in one task.
    """
    out = links.groupBy("kind", "from").agg(F.sum("links").alias("all"))
    shares = links.join(out, ["kind", "from"]).select("kind", "from", "to", (F.col("links") / F.col("all") * damping).alias("share"), F.lit(0).alias("stays"))
    total = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    start = seeds.join(total, "kind").where("total > 0 and weight > 0").select("kind", "host", (F.col("weight") / F.col("total") * (1 - damping)).alias("score"))
    hosts = shares.select("kind", F.col("to").alias("host")).union(shares.select("kind", "from")).union(start.select("kind", "host")).distinct()
    # By a link to itself a host keeps its score.
    own = hosts.select("kind", F.col("host").alias("from"), F.col("host").alias("to"), F.lit(0.0).alias("share"), F.lit(1).alias("stays"))
    steps = cut_lineage(shares.unionByName(own))
    parts = steps.count() // TASK_LINKS + 1
    steps = steps.coalesce(parts)
    ranks = start.withColumn("fresh", F.col("score"))
    while True:
        for _ in range(ROUNDS_A_JOB):
            moved = F.col("fresh") * F.col("share")
            ranks = (
                ranks.withColumnRenamed("host", "from").join(steps, ["kind", "from"])
                .groupBy("kind", F.col("to").alias("host"))
                .agg(F.sum(F.col("score") * F.col("stays") + moved).alias("score"), F.sum(moved).alias("fresh"))
                .coalesce(parts)
            )
        ranks = cut_lineage(ranks)
        added, reached = ranks.agg(F.sum("fresh"), F.count_if((F.col("fresh") > 0) & (F.col("score") == F.col("fresh")))).first()
        if not reached and (added or 0.0) < tolerance:
            return ranks.where("score > 0").drop("fresh")


def judge_pages(pages: DataFrame, rules=RULES) -> DataFrame:
    """Allow or block every page: page_id, host, path, rule (or null), verdict and the host's distrust.

    A null url or one without ``://`` has an empty host and path, fits no rule
    and is allowed, as is every host that neither trust nor distrust reaches
    or that has as much of one as of the other. Rows that repeat a page are
    judged alike.
    """
    known = pages.select("page_id", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).withColumn(
        "found", first_rule(F.col("host"), F.col("path"), rules)
    )
    links = cut_lineage(host_links(known))  # pages are searched for links once
    both = links.withColumn("kind", F.lit("trust")).unionByName(
        links.select(F.col("to").alias("from"), F.col("from").alias("to"), "links", F.lit("distrust").alias("kind"))
    )
    kind = F.when(F.col("found.verdict") == "allow", "trust").otherwise("distrust")
    seeds = known.where("found is not null and host != ''").groupBy(kind.alias("kind"), "host").agg(F.count(F.lit(1)).alias("weight"))
    ranks = spread(both, seeds)
    side = lambda k: F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0))
    hosts = ranks.groupBy("host").agg((side("distrust") / (side("trust") + side("distrust"))).alias("distrust"))
    return known.drop("html").join(hosts, "host", "left").select(
        "page_id", "host", "path", "found.rule",
        F.coalesce("found.verdict", F.when(F.col("distrust") > 0.5, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("distrust", F.lit(0.5)).alias("distrust"),
    )


def page_verdicts(spark, folder: str) -> DataFrame:
    """Verdicts on all pages."""
    return judge_pages(spark.read.parquet(f"{folder}/pages.parquet"))
