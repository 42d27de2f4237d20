"""Documents that contain passages of a benchmark.

The benchmark's word windows are hashed into a bitmap of a fixed size, which is
broadcast; a larger benchmark only sets more of its bits. One scan of the
documents looks up every window in the bitmap. What it finds is then verified
by joining the words themselves with the benchmark's windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestlog.llm import text
from nestlog.llm.rows import KEY, keyed

WINDOW_WORDS = 13
BITMAP_BITS = 25
PERCENT_HIT = 5


def _window_text(low: bytes, starts: np.ndarray, ends: np.ndarray, at: int, n: int) -> str:
    return b" ".join(low[a:b] for a, b in zip(starts[at : at + n], ends[at : at + n], strict=True)).decode()


def _benchmark_windows(window: int):
    """Rows (item_id, length, hash, words) for the windows of each item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text.blocks(batches):
            hashes, starts, ends, first = text.words(data, offsets, text.WORD_BYTES)
            low = text.LOWER[data].tobytes()
            items, lengths, keys, passages = [], [], [], []
            for item, a, b in zip(rows.column("item_id").to_pylist(), first[:-1], first[1:], strict=True):
                n = int(min(window, b - a))
                if n:
                    keys += text.window_hashes(hashes[a:b], n).view(np.int64).tolist()
                    passages += [_window_text(low, starts, ends, i, n) for i in range(a, b - n + 1)]
                    items += [item] * (b - a - n + 1)
                    lengths += [n] * (b - a - n + 1)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(items, pa.string()),
                    pa.array(lengths, pa.int32()),
                    pa.array(keys, pa.int64()),
                    pa.array(passages, pa.string()),
                ],
                names=["item_id", "length", "hash", "words"],
            )

    return run


def _scanned(bitmap, lengths: list[int]):
    """A row for each window whose bit is set, and one for each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = bitmap.value
        for rows, data, offsets in text.blocks(batches):
            hashes, starts, ends, first = text.words(data, offsets, text.WORD_BYTES)
            low = text.LOWER[data].tobytes()
            n_words = np.diff(first)
            doc, at, length = [np.arange(len(n_words))], [np.full(len(n_words), -1)], [np.zeros(len(n_words), int)]
            for n in lengths:
                places = text.inner_windows(first, n)
                bit = text.window_hashes(hashes, n)[places] >> np.uint64(64 - BITMAP_BITS)
                found = places[(bits[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1]
                doc.append(np.searchsorted(first, found, side="right") - 1)
                at.append(found)
                length.append(np.full(len(found), n))
            doc, at, length = map(np.concatenate, (doc, at, length))
            # Words hold no NUL, so the documents' own rows match no window.
            passages = [
                _window_text(low, starts, ends, i, n) if n else f"\0{d}"
                for d, i, n in zip(doc.tolist(), at.tolist(), length.tolist(), strict=True)
            ]
            begin = np.where(length > 0, at - first[doc], 0)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id").cast(pa.int64()).take(pa.array(doc)),
                    pa.array(n_words[doc].astype(np.int64)),
                    pa.array(begin.astype(np.int64)),
                    pa.array((begin + length).astype(np.int64)),
                    pa.array(passages, pa.string()),
                ],
                names=["doc_id", "n_words", "begin", "end", "words"],
            )

    return run


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document lies in passages of the benchmark.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored. Words are compared in lower case without the
    punctuation between them. A passage is ``window`` consecutive words of an
    item, or all words of a shorter one.

    Returns doc_id, n_words, n_hit (words inside any passage), items (sorted
    ids, as strings, of the items with a passage in the document), spans (the
    hit word ranges, begin and end) and contaminated (at least 5% of the words
    are hit). A null or wordless text has no words and no hits. Items without
    an id count as hits but are not listed. Rows that repeat a doc_id are
    reported as one document with all their passages; rows without a doc_id
    are left out.
    """
    spark = docs.sparkSession
    passages = (
        benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
        .mapInArrow(_benchmark_windows(window), "item_id string, length int, hash long, words string")
        .distinct()
    )
    bit = F.shiftrightunsigned("hash", 64 - BITMAP_BITS)
    words = passages.groupBy(F.shiftright(bit, 6).alias("at")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast(shiftrightunsigned(hash, {64 - BITMAP_BITS}) & 63 as int)))").alias("bits")
    )
    bits = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    set_words = words.toArrow()  # at most one row for each 64 bits of the bitmap
    bits[set_words["at"].to_numpy()] = set_words["bits"].to_numpy().view(np.uint64)
    lengths = sorted(r.length for r in passages.select("length").distinct().collect())

    scanned = (
        docs.where("doc_id IS NOT NULL")
        .select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(
            _scanned(spark.sparkContext.broadcast(bits), lengths),
            "doc_id long, n_words long, begin long, end long, words string",
        )
    )
    known = passages.select("words", "item_id", F.lit(True).alias("hit"))
    covered = """
        aggregate(places, named_struct('spans', cast(array() as array<struct<begin: bigint, end: bigint>>)),
          (a, x) -> named_struct('spans',
            if(size(a.spans) > 0 and x.begin <= element_at(a.spans, -1).end,
               concat(slice(a.spans, 1, size(a.spans) - 1), array(named_struct(
                 'begin', element_at(a.spans, -1).begin, 'end', greatest(element_at(a.spans, -1).end, x.end)))),
               concat(a.spans, array(x)))),
          a -> a.spans)
    """
    return (
        scanned.join(known, "words", "left")
        .groupBy("doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            F.array_sort(F.collect_set("item_id")).alias("items"),
            F.array_sort(F.collect_set(F.when(F.col("hit"), F.struct("begin", "end")))).alias("places"),
        )
        .withColumn("spans", F.expr(covered))
        .withColumn("n_hit", F.expr("aggregate(spans, 0L, (n, x) -> n + x.end - x.begin)"))
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            "items",
            "spans",
            ((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= PERCENT_HIT * F.col("n_words"))).alias("contaminated"),
        )
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns.

    Different texts with one doc_id are judged by themselves. Rows without a
    doc_id are kept.
    """
    known = keyed(docs.where("doc_id IS NOT NULL"))
    found = benchmark_hits(known.select(F.col(KEY).alias("doc_id"), "text"), benchmark).where("contaminated")
    clean = known.join(found.select(F.col("doc_id").alias(KEY)), KEY, "left_anti").select(docs.columns)
    return clean.union(docs.where("doc_id IS NULL"))
