"""Mixing sources to target weights along a curriculum.

Each source gets a target number of words. Its documents are taken in a fixed
random order, again and again if the target exceeds the source, and the one
on which the demand ends is cut there. While training runs from 0 to 1, the
weight of a source rises or falls in a straight line; integrating it gives the
share of its words taken by any moment, and inverting that gives the moment
at which each document is due.

Everything is built from DataFrame functions. Running sums go over groups of a
few thousand documents and then over the groups, so a source of any size is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestlog.llm.lineage import durable
from nestlog.llm.rows import KEY, keyed

WEIGHTS = (5.0, 2.0, 1.0)
# Change of weight from start to end: heavy sources lead, light ones follow.
TILTS = (-0.5, 0.0, 0.5)
MOST_REPEATS = 3
GROUP_DOCUMENTS = 4096

_WORD = r"[^\\x20\\x09-\\x0D]"
_WORD_END = r"(?<=[^\\x20\\x09-\\x0D])(?=[\\x20\\x09-\\x0D])"


def source_targets(sizes: DataFrame, weights=WEIGHTS, tilts=TILTS, most_repeats=MOST_REPEATS) -> DataFrame:
    """The target of each source, from rows (source, size).

    Sources in code point order, null last, take the weights in turn and
    share the sum of all sizes by weight. No target exceeds ``most_repeats``
    times its source; what is over goes to the others by weight. Sources with
    the lowest limit for their weight reach it first, so one pass in that
    order finds the level at which the rest settle.
    """
    listed = lambda values: "array(" + ", ".join(f"{float(v)}D" for v in values) + ")"
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
        .withColumn("source_no", F.expr("row_number() OVER (ORDER BY source ASC NULLS LAST) - 1"))
        .withColumn("weight", F.expr(f"{listed(weights)}[source_no % {len(weights)}]"))
        .withColumn("tilt", F.expr(f"{listed(tilts)}[source_no % {len(tilts)}]"))
        .withColumn("most", F.col("source_size") * float(most_repeats))
        .withColumn("place", F.expr("row_number() OVER (ORDER BY most / weight, source_no)"))
        .withColumn(
            "level",
            F.expr("""(sum(source_size) OVER () - (sum(most) OVER (ORDER BY place) - most))
                      / sum(weight) OVER (ORDER BY place DESC)"""),
        )
        .withColumn("settled", F.expr("min(if(most >= level * weight, struct(place, level), null)) OVER ()"))
        .withColumn("target", F.expr("coalesce(least(most, settled.level * weight), most)"))
        .select("source", "source_no", "source_size", "n_docs", "tilt", "target")
    )


def mixture(docs: DataFrame, weights=WEIGHTS, tilts=TILTS, most_repeats=MOST_REPEATS) -> DataFrame:
    """How many words of each document the mix takes, and when.

    ``docs`` needs doc_id, source and text; other columns are ignored. Returns
    for each row doc_id, size (its words), source_size, target (of its source),
    taken (words taken, repeats counted) and positions: for each time the
    document is taken, when it is due (0 to 1) and how many words of it. A
    null or wordless text has size 0 and is never taken. Null is a source of
    its own. Repeated rows are documents of their own. The order depends only
    on doc_id and size, so reruns agree.
    """
    sizes = durable(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            F.expr(f"coalesce(regexp_count(text, '{_WORD}+'), 0)").cast("long").alias("size"),
        )
    )
    targets = source_targets(sizes, weights, tilts, most_repeats)
    placed = (
        sizes.join(F.broadcast(targets), sizes.source.eqNullSafe(targets.source))
        .drop("source")
        .withColumn("shuffled", F.xxhash64("doc_id", F.lit(8)))
        .withColumn("part", F.expr(f"pmod(shuffled, 1 + n_docs div {GROUP_DOCUMENTS})"))
    )
    parts = (
        placed.groupBy("source_no", "part")
        .agg(F.sum("size").alias("words"))
        .select("source_no", "part", F.expr("sum(words) OVER (PARTITION BY source_no ORDER BY part) - words").alias("ahead"))
    )
    within = "sum(size) OVER (PARTITION BY source_no, part ORDER BY shuffled, doc_id, size ROWS UNBOUNDED PRECEDING) - size"
    # A pass takes the whole source once; the last one ends at the target.
    passes = """transform(sequence(0, cast(floor(target / source_size) as int)), p -> struct(
        p * source_size + begin as demand,
        cast(greatest(0, least(size, round(target) - p * source_size - begin)) as bigint) as words))"""
    # The share taken by moment t is (1 - tilt) t + tilt t^2.
    due = """if(tilt = 0, x.demand / target,
        (sqrt(pow(1 - tilt, 2) + 4 * tilt * (x.demand / target)) - (1 - tilt)) / (2 * tilt))"""
    return (
        placed.withColumn("within", F.expr(within))
        .join(parts, ["source_no", "part"])
        .withColumn("begin", F.col("ahead") + F.col("within"))
        .withColumn("passes", F.expr(f"if(size > 0, filter({passes}, x -> x.words > 0), array())"))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.expr("aggregate(passes, 0L, (n, x) -> n + x.words)").alias("taken"),
            F.expr(f"transform(passes, x -> struct({due} as position, x.words as words))").alias("positions"),
        )
    )


def mixed(docs: DataFrame) -> DataFrame:
    """The documents of the mix in training order, with their own columns.

    A document taken several times is there as often. Where the demand of its
    source ends within it, its text ends there too. Rows with the same
    doc_id and text count once; different texts are documents of their own, also
    with one doc_id or none.
    """
    rows = keyed(docs).dropDuplicates([KEY])
    taken = mixture(rows.select(F.col(KEY).alias("doc_id"), "source", "text")).select(
        F.col("doc_id").alias(KEY), "size", F.explode("positions").alias("at")
    )
    words = F.expr(f"array_join(slice(split(text, '{_WORD_END}'), 1, cast(at.words as int)), '')")
    text = F.when(F.col("at.words") < F.col("size"), words).otherwise(F.col("text"))
    ordered = (
        rows.join(taken, KEY)
        .withColumn("text", text)
        .repartitionByRange("at.position", KEY)
        .sortWithinPartitions("at.position", KEY)
    )
    return ordered.select(docs.columns)
