"""Near-duplicate documents by HyperMinHash.

A document is the set of its word shingles. Its signature keeps, for each of
128 hash functions, the smallest shingle hash in 16 bits: the number of
leading zeros (6 bits) and the 10 bits after the first one. Every hash
function has a register of its own, so that short texts leave none empty.

Four registers form a band. Documents that share a band are candidates; their
registers estimate the similarity, corrected for registers that are equal by
chance, and what may reach the threshold is confirmed on the full sets. At a
similarity of 0.75 the bands miss about five pairs in a million.

Equal sets are treated as one document throughout. Small bands compare all
their documents. In a band of more, mostly one large group of near copies, the documents
that most others are near to are compared with all first. That leaves documents
outside the largest component of the band. Most of them can't be similar to any
of the rest, as too many of their shingles occur in their own component alone;
those are set aside. The others are compared with what their shingles leave
possible, each pair once, a limited number of documents a round, until each band
is one component or every pair that could join two of them has been compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestlog.llm import text
from nestlog.llm.graph import components
from nestlog.llm.lineage import durable
from nestlog.llm.rows import KEY, keyed

REGISTERS = 128
MANTISSA_BITS = 10
SHINGLE_WORDS = 5
PERCENT = 75
SMALL_BAND = 24
CENTRAL_PIVOTS = 1
ROUND_PIVOTS = 256
SIFTINGS = 2
# The estimate has a standard error of at most 0.045; six of them are allowed.
ESTIMATE_SLACK = 0.27

_MULTIPLIERS = np.random.default_rng(7).integers(1 << 62, size=REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SIGNATURE = "doc_id long, n_shingles long, set_a long, set_b long, registers binary"


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each document, sorted, and the index of
    each document's first one (one more at the end).

    A document of fewer than ``n`` words, but not none, has its whole
    sequence of words as its one shingle.
    """
    hashes, _, _, first = text.words(data, offsets, text.NOT_SPACE)
    n_words = np.diff(first)
    at = text.inner_windows(first, n)
    doc = np.repeat(np.arange(len(n_words)), np.maximum(n_words - n + 1, 0))
    short = np.flatnonzero((n_words > 0) & (n_words < n))
    whole = np.array(
        [text.window_hashes(hashes[first[d] : first[d + 1]], n_words[d])[0] for d in short], np.uint64
    )
    shingles = np.concatenate([text.window_hashes(hashes, n)[at], whole])
    doc = np.concatenate([doc, short])
    order = np.lexsort((shingles, doc))
    shingles, doc = shingles[order], doc[order]
    new = np.ones(len(doc), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (doc[1:] != doc[:-1])
    shingles, doc = shingles[new], doc[new]
    return shingles, np.searchsorted(doc, np.arange(len(n_words) + 1))


def compressed(least: np.ndarray) -> np.ndarray:
    """Leading zeros and the bits after the first one of 64-bit minima."""
    top = (least >> np.uint64(11)).astype(np.float64)
    zeros = (53 - np.frexp(top)[1]).astype(np.uint64)
    after = (least << zeros) << np.uint64(1)
    return ((zeros << np.uint64(MANTISSA_BITS)) | (after >> np.uint64(64 - MANTISSA_BITS))).astype(np.uint16)


def _signatures(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text.blocks(batches):
            shingles, first = shingle_sets(data, offsets, shingle_words)
            counts = np.diff(first)
            full = np.flatnonzero(counts)
            registers = np.zeros((len(counts), REGISTERS), np.uint16)
            sums = np.zeros((2, len(counts)), np.uint64)
            if len(full):
                starts = first[:-1][full]
                for k, factor in enumerate(_MULTIPLIERS):
                    registers[full, k] = compressed(np.minimum.reduceat(shingles * factor, starts))
                sums[0, full] = np.add.reduceat(shingles, starts)
                sums[1, full] = np.add.reduceat(text.mix(shingles + np.uint64(1)), starts)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id").cast(pa.int64()),
                    pa.array(counts.astype(np.int64)),
                    pa.array(sums[0].view(np.int64)),
                    pa.array(sums[1].view(np.int64)),
                    pa.array([r.tobytes() for r in registers], pa.binary()),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "registers"],
            )

    return run


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document and band: four registers and the band's number."""
    for rows in batches:
        registers = np.frombuffer(b"".join(rows.column("registers").to_pylist()), np.uint64)
        per_doc = REGISTERS // 4
        keys = text.mix(registers.reshape(-1, per_doc) + text.mix(np.arange(1, per_doc + 1, dtype=np.uint64)))
        doc = np.repeat(rows.column("doc_id").to_numpy(), per_doc)
        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(doc)], names=["band", "doc"])


def chance_matches(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """How likely a register is equal for unrelated sets of n and m shingles."""
    upper = 2.0 ** -np.arange(54)
    octave = lambda k: (1 - upper / 2) ** k[:, None] - (1 - upper) ** k[:, None]
    return (octave(n) * octave(m)).sum(axis=1) / 2**MANTISSA_BITS


def _estimated(least: float):
    """Keep the pairs whose registers leave it possible that they are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            a, b = (
                np.frombuffer(b"".join(rows.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                for c in ("registers_u", "registers_v")
            )
            chance = chance_matches(rows.column("n_u").to_numpy(), rows.column("n_v").to_numpy())
            similarity = ((a == b).mean(axis=1) - chance) / (1 - chance)
            yield rows.select(["u", "v"]).filter(pa.array(similarity >= least))

    return run


def _full_sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text.blocks(batches):
            shingles, first = shingle_sets(data, offsets, shingle_words)
            sets = [shingles[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").cast(pa.int64()), pa.array(sets, pa.binary())], names=["doc", "shingles"]
            )

    return run


def _confirmed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            linked = np.zeros(rows.num_rows, bool)
            for i, (a, b) in enumerate(zip(rows.column("shingles_u"), rows.column("shingles_v"), strict=True)):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = np.sort(np.concatenate([a, b]))
                shared = int((both[1:] == both[:-1]).sum())
                linked[i] = 100 * shared >= percent * (len(both) - shared)
            yield rows.select(["u", "v"]).filter(pa.array(linked))

    return run


def _each_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        sets = rows.column("shingles").to_pylist()
        counts = [len(x) // 8 for x in sets]
        columns = [np.repeat(rows.column(c).to_numpy(), counts) for c in ("doc", "component")]
        shingles = np.frombuffer(b"".join(sets), np.int64)
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(shingles)], names=["doc", "component", "shingle"])


def _own_shingles(named: DataFrame, sets: DataFrame) -> DataFrame:
    """How many shingles of each document occur in no other component: doc, own.

    Of the documents that share such a shingle the first and the last count it,
    so the number is never too high, and exact for components of up to two.
    """
    docs = named.select("doc", "component").distinct()
    found = (
        docs.join(sets, "doc")
        .select("doc", "component", "shingles")
        .mapInArrow(_each_shingle, "doc long, component long, shingle long")
        .groupBy("shingle")
        .agg(*(f(c).alias(f"{c}_{n}") for c in ("component", "doc") for n, f in (("lo", F.min), ("hi", F.max))))
        .where("component_lo = component_hi")
    )
    holders = found.select(F.explode(F.array_distinct(F.array("doc_lo", "doc_hi"))).alias("doc"))
    return docs.select("doc").join(holders.groupBy("doc").agg(F.count("*").alias("own")), "doc", "left").na.fill({"own": 0})


def _beside(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """Each pair (u, v) with the table's columns for u and for v."""
    for side in ("u", "v"):
        named = [F.col(c).alias(f"{c}_{side}") for c in columns]
        pairs = pairs.join(table.select(F.col("doc").alias(side), *named), side)
    return pairs


def _pairs(a: str, b: str) -> list:
    return [F.greatest(a, b).alias("u"), F.least(a, b).alias("v")]


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or in a chain.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row
    for each row: doc_id, n_shingles (size of its set), component_id (the
    smallest doc_id of its group) and kept (whether it is that document).
    Two documents are linked if they share at least ``percent`` of the union
    of their sets. A null or wordless text has an empty set and is linked
    with nothing. Rows without a doc_id stand alone, with a null component,
    and are kept. Rows that repeat a doc_id count as one document.
    """
    found = durable(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_signatures(shingle_words), _SIGNATURE)
    )
    usable = found.where("n_shingles > 0 AND doc_id IS NOT NULL")
    # One document stands for all with the same set.
    classes = usable.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
    firsts = durable(
        usable.join(classes, ["set_a", "set_b", "n_shingles", "doc_id"])
        .select(F.col("doc_id").alias("doc"), F.col("n_shingles").alias("n"), "registers", "set_a", "set_b")
        .dropDuplicates(["doc", "set_a", "set_b"])
    )
    bands = firsts.select(F.col("doc").alias("doc_id"), "registers").mapInArrow(_bands, "band long, doc long")
    sizes = bands.groupBy("band").agg(F.count("*").alias("size"), F.min("doc").alias("lo"), F.max("doc").alias("hi"))
    sizes = durable(sizes.where("lo < hi"))
    members = durable(bands.join(sizes.where("size > 2").select("band", "size"), "band"))
    two = sizes.where("size = 2").select(*_pairs("lo", "hi"))
    few = members.where(F.col("size") <= SMALL_BAND)
    few = (
        few.join(few.select("band", F.col("doc").alias("other")), "band")
        .where("doc > other")
        .select(*_pairs("doc", "other"))
    )
    many = members.where(F.col("size") > SMALL_BAND).select("band", "doc").distinct()
    # The document that most others share bands with is likely their origin. What
    # it doesn't link is left to the siftings, which compare no pairs.
    central = members.groupBy("doc").agg(F.sum("size").alias("near"))
    nearest = Window.partitionBy("band").orderBy(F.desc("near"), "doc")
    pivots = durable(
        many.join(central, "doc")
        .withColumn("place", F.row_number().over(nearest))
        .where(F.col("place") <= CENTRAL_PIVOTS)
        .select("band", F.col("doc").alias("pivot"))
    )
    first_round = many.join(pivots, "band").where("doc != pivot")
    pairs = durable(two.union(few).union(first_round.select(*_pairs("doc", "pivot"))).distinct())

    compared = pairs.select(F.col("u").alias("doc")).union(pairs.select(F.col("v").alias("doc")))
    compared = compared.union(many.select("doc")).distinct()
    sets = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(
        compared.select(F.col("doc").alias("doc_id")), "doc_id", "left_semi"
    )
    sets = durable(sets.mapInArrow(_full_sets(shingle_words), "doc long, shingles binary"))

    def links(pairs: DataFrame) -> DataFrame:
        least = percent / 100 - ESTIMATE_SLACK
        likely = _beside(pairs, firsts, "n", "registers").mapInArrow(_estimated(least), "u long, v long")
        return _beside(likely, sets, "shingles").mapInArrow(_confirmed(percent), "u long, v long")

    groups = components(links(pairs))

    def divided(left: DataFrame) -> DataFrame:
        """Bands whose documents are not yet one component."""
        named = left.join(groups, F.col("doc") == groups.node, "left").drop("node")
        named = named.withColumn("component", F.coalesce("component", "doc"))
        split = named.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
        return named.join(split.select("band"), "band")

    sizes = firsts.groupBy("doc").agg(F.min("n").alias("n"))
    left = many.join(sizes, "doc").select("band", "doc", "n")
    for _ in range(SIFTINGS):
        named = durable(divided(left.select("band", "doc", "n")))
        if named.isEmpty():
            left = named.withColumn("own", F.lit(0)).drop("component")
            break
        least = named.join(named.groupBy("band").agg(F.min("n").alias("least")), "band")
        least = least.groupBy("doc").agg(F.min("least").alias("least"))
        own = _own_shingles(named, sets).join(least, "doc")
        # The largest intersection with others against the smallest union.
        possible = 100 * (F.col("n") - F.col("own")) >= percent * F.greatest(F.col("least") + F.col("own"), "n")
        left = named.join(own, "doc").where(possible).select("band", "doc", "n", "own")
    # A pair that shares several bands is compared in the first of them.
    left = durable(left.join(left.groupBy("doc").agg(F.collect_set("band").alias("bands")), "doc"))
    while not left.isEmpty():
        left = durable(divided(left))
        if left.isEmpty():
            break
        parts = left.groupBy("band", "component").agg(F.count("*").alias("part"))
        largest = parts.groupBy("band").agg(F.max(F.struct("part", "component"))["component"].alias("component"))
        parts = parts.join(largest, ["band", "component"], "left_anti")
        smallest = Window.partitionBy("band").orderBy("part", "component", "doc")
        pivots = durable(
            left.join(parts, ["band", "component"])
            .withColumn("place", F.row_number().over(smallest))
            .where(F.col("place") <= ROUND_PIVOTS)
            .select("band", *(F.col(c).alias(f"{c}_p") for c in ("doc", "n", "own", "bands", "component")))
        )
        shared = F.least(F.col("n") - F.col("own"), F.col("n_p") - F.col("own_p"))
        pairs = left.join(pivots, "band").where(
            (F.col("component") != F.col("component_p"))
            & (100 * shared >= percent * (F.col("n") + F.col("n_p") - shared))
            & (F.array_min(F.array_intersect("bands", "bands_p")) == F.col("band"))
        )
        known = groups.where("node != component").select(F.col("node").alias("u"), F.col("component").alias("v"))
        groups = components(known.union(links(pairs.select(*_pairs("doc", "doc_p")).distinct())))
        done = pivots.select("band", F.col("doc_p").alias("doc"))
        left = left.drop("component").join(done, ["band", "doc"], "left_anti")

    of_class = classes.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "doc_id").alias("component")
    )
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (
        found.join(of_class, ["set_a", "set_b", "n_shingles"], "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), component))
        .select(
            "doc_id",
            "n_shingles",
            "component_id",
            F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"),
        )
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    Different texts with one doc_id are documents of their own. Rows without a
    doc_id are all kept.
    """
    known = keyed(docs.where("doc_id IS NOT NULL"))
    kept = near_duplicates(known.select(F.col(KEY).alias("doc_id"), "text")).where("kept")
    ids = kept.select(F.col("doc_id").alias(KEY)).distinct()
    one = known.join(ids, KEY, "left_semi").dropDuplicates([KEY]).select(docs.columns)
    return one.union(docs.where("doc_id IS NULL"))
