"""Conversations from messages that quote each other.

Mail and forum messages repeat what they answer behind ">" marks. The marks give
each line a quote level, and the lines of one level in a row are a passage.
Passages, normalised and hashed, are joined to the latest earlier message of the
conversation that says the same lines in a row. Where no message says all of a
passage, as when the quote was shortened, its single lines are looked up
instead. The message that most of the outermost quote comes from is the one
replied to. The quotes can then go, since the conversation holds the originals.

Only DataFrame functions are used. Who said a passage is aggregated before the
join, so one that everybody repeats adds no row for each pair of messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestlog.llm.lineage import durable

PART_TURNS = 100

_MARKS = r"^(?:[ \\t]*>)+[ \\t]?"


def _lines(messages: DataFrame) -> DataFrame:
    """Each message as conv_id, turn and the list of its lines that aren't
    empty, with level, hash and length. Repeated messages count once."""
    level = f"length(regexp_replace(regexp_extract(l, '{_MARKS}', 0), '[^>]', ''))"
    said = f"lower(trim(regexp_replace(regexp_replace(l, '{_MARKS}', ''), '\\\\s+', ' ')))"
    split = f"transform(split(text, '\\n'), l -> struct({level} AS level, {said} AS said))"
    return (
        messages.selectExpr("conv_id", "turn", f"coalesce(filter({split}, l -> l.said != ''), array()) AS lines")
        .where("conv_id IS NOT NULL AND turn IS NOT NULL")
        .selectExpr(
            "conv_id",
            "turn",
            "transform(lines, l -> struct(l.level AS level, xxhash64(l.said) AS hash, length(l.said) AS length)) AS lines",
        )
        .distinct()
    )


def _quotes(lines: DataFrame) -> DataFrame:
    """The quoted passages, which are the runs of lines of one level, and the
    single lines of those with several: conv_id, turn, level, first (the hash of
    the first line), size, hash, and the length as a passage and as a line."""
    begins = "filter(sequence(0, size(lines) - 1), i -> lines[i].level IS DISTINCT FROM get(lines, i - 1).level)"
    run = "slice(lines, b + 1, coalesce(get(begins, i + 1), size(lines)) - b)"
    whole = "struct(run.hash AS said, aggregate(run.length, 0L, (n, l) -> n + l) AS passage, 0L AS line)"
    single = "struct(array(l.hash) AS said, 0L AS passage, bigint(l.length) AS line)"
    return (
        lines.where("size(lines) > 0")
        .selectExpr("conv_id", "turn", "lines", f"{begins} AS begins")
        .selectExpr("conv_id", "turn", f"explode(transform(begins, (b, i) -> {run})) AS run")
        .where("run[0].level > 0")
        .selectExpr(
            "conv_id",
            "turn",
            "run[0].level AS level",
            f"explode(concat(array({whole}), transform(filter(run, l -> size(run) > 1), l -> {single}))) AS q",
        )
        .selectExpr(
            "conv_id", "turn", "level", "q.said[0] AS first", "size(q.said) AS size", "xxhash64(q.said) AS hash", "q.passage", "q.line"
        )
    )


def _originals(lines: DataFrame, quotes: DataFrame) -> DataFrame:
    """What each message says itself: the hash of every line, and of every
    passage that begins like a quoted one and is as long."""
    sizes = quotes.where("size > 1").groupBy("conv_id", "first").agg(F.collect_set("size").alias("sizes"))
    fits = "filter(concat(array(1), coalesce(l.sizes, array())), n -> l.at + n <= size(own))"
    return (
        lines.selectExpr("conv_id", "turn", "filter(lines, l -> l.level = 0).hash AS own")
        .selectExpr("conv_id", "turn", "xxhash64(own) AS message", "posexplode(own) AS (at, first)")
        .join(sizes, ["conv_id", "first"], "left")
        .groupBy("conv_id", "turn", "message")
        .agg(F.array_sort(F.collect_set(F.struct("at", "first", "sizes"))).alias("own"))
        .selectExpr(
            "conv_id",
            "turn",
            f"explode(flatten(transform(own, l -> transform({fits}, n -> xxhash64(slice(own, l.at + 1, n).first))))) AS hash",
        )
    )


def _sources(quotes: DataFrame, originals: DataFrame) -> DataFrame:
    """Add to each quote the latest earlier turn that says it, if there is one.

    The turns that say the same are kept in lists for stretches of turns, each
    with the last turn before it, so what everybody repeats is never one list.
    """
    part = F.floor(F.col("turn") / PART_TURNS).alias("part")
    quotes = quotes.select("*", part)
    before = Window.partitionBy("conv_id", "hash").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    said = (
        originals.select("conv_id", "hash", part, "turn")
        .union(quotes.select("conv_id", "hash", "part", F.lit(None)))
        .groupBy("conv_id", "hash", "part")
        .agg(F.collect_set("turn").alias("turns"), F.max("turn").alias("last"))
        .select("conv_id", "hash", "part", "turns", F.max("last").over(before).alias("before"))
    )
    return quotes.join(said, ["conv_id", "hash", "part"]).withColumn(
        "source", F.expr("coalesce(array_max(filter(turns, t -> t < turn)), before)")
    )


def replies(messages: DataFrame) -> DataFrame:
    """The turn that each turn of a conversation answers, and the first turn of
    its thread: conv_id, turn, parent (null: none) and thread."""
    lines = durable(_lines(messages))
    quotes = _quotes(lines)
    parents = (
        _sources(quotes, _originals(lines, quotes))
        .where("source IS NOT NULL")
        .groupBy("conv_id", "turn", "level", "source")
        .agg(F.sum("passage").alias("passages"), F.sum("line").alias("lines"))
        .groupBy("conv_id", "turn")
        .agg(F.max(F.struct(-F.col("level"), "passages", "lines", "source"))["source"].alias("parent"))
    )
    known = lines.select("conv_id", "turn").distinct()
    threads = durable(
        known.join(parents, ["conv_id", "turn"], "left").withColumn("thread", F.coalesce("parent", "turn"))
    )
    # Each step doubles how far up a message has looked for its first turn.
    while True:
        above = threads.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("higher"))
        threads = durable(
            threads.join(above, ["conv_id", "thread"]).select(
                "conv_id", "turn", "parent", F.col("higher").alias("thread"), (F.col("higher") < F.col("thread")).alias("moved")
            )
        )
        if threads.where("moved").isEmpty():
            return threads.drop("moved")
        threads = threads.drop("moved")


def linked_conversations(messages: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Threads of messages in reply order, without the quotes.

    ``messages`` needs conv_id, turn, role and text; other columns are ignored.
    Returns one row for each thread and stretch of ``part_turns`` turns: conv_id,
    thread (its first turn), part and messages, a list of turn, parent, role and
    text in order. A quote whose original is not in the conversation, or comes
    later, links to nothing. Null and empty texts stay as empty messages.
    Repeated rows count once; different messages with one turn number stand
    beside each other and are answered together. Rows without a conv_id or turn
    can't be placed and are left out.
    """
    own = f"trim(array_join(filter(split(text, '\\n'), l -> NOT l RLIKE '{_MARKS}'), '\\n'))"
    return (
        messages.select("conv_id", "turn", "role", F.expr(f"coalesce({own}, '')").alias("text"))
        .distinct()
        .join(replies(messages), ["conv_id", "turn"])
        .groupBy("conv_id", "thread", F.floor(F.col("turn") / part_turns).alias("part"))
        .agg(F.array_sort(F.collect_list(F.struct("turn", "parent", "role", "text"))).alias("messages"))
    )
