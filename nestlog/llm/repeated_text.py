"""Removal of long passages that occur more than once, by suffix arrays.

Every string of 200 bytes has an anchor: of the 24-byte strings in it, the one
with the smallest hash. Equal strings have equal anchors, so only strings whose
anchor occurs twice need comparing. Neighbouring strings with one anchor form a
segment. Segments go to shards by anchor, equal ones only once, and each shard
sorts its suffixes by Larsson-Sadakane refinement in numpy. A suffix is repeated
if another one has the same first 200 bytes; the ranks at 128 bytes tell this
for all suffixes at once.

An anchor with very many different segments is split over several shards. Those
also report a hash of each string, and strings found in two of them are repeated
too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestlog.llm import text
from nestlog.llm.lineage import durable

LENGTH = 200
ANCHOR_BYTES = 24
SHARD_BYTES = 4 << 20
MOST_SEGMENTS = 20_000
_BLOCK_BYTES = 2 << 20


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Document, first start, number of starts, anchor and hash of each run of
    strings with one anchor."""
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    starts = text.spread(offsets[:-1], counts)
    if not len(starts):
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    size = min(ANCHOR_BYTES, length)
    grams = text.gram_hashes(data, size)
    low = np.uint64(0xFFFFFFFF)
    placed = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    anchor = (_window_minima(placed, length - size + 1)[starts] & low).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (np.diff(starts) != 1)
    doc = np.repeat(np.arange(len(counts)), counts)
    new[1:] |= doc[1:] != doc[:-1]
    at = np.flatnonzero(new)
    n = np.diff(np.append(at, len(starts)))
    begin = starts[at]
    hashes = text.run_hashes(data, begin, begin + n + length - 1)
    hashes = text.mix(hashes + (anchor[at] - begin).astype(np.uint64))
    return doc[at], begin - offsets[doc[at]], n, grams[anchor[at]], hashes


def _segments(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text.blocks(batches, size=_BLOCK_BYTES):
            doc, begin, n, anchor, segment = segments(data, offsets, length)
            # A line repeated throughout a document is one row with all its places.
            order = np.lexsort((begin, segment, anchor, doc))
            doc, begin, n, anchor, segment = (x[order] for x in (doc, begin, n, anchor, segment))
            new = np.ones(len(doc), bool)
            new[1:] = (doc[1:] != doc[:-1]) | (anchor[1:] != anchor[:-1]) | (segment[1:] != segment[:-1])
            first = np.flatnonzero(new)
            places = pa.ListArray.from_arrays(pa.array(np.append(first, len(doc)), pa.int32()), pa.array(begin, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchor[first].view(np.int64)),
                    pa.array(segment[first].view(np.int64)),
                    rows.column("key").take(pa.array(doc[first])),
                    places,
                    pa.array(n[first]),
                ],
                names=["anchor", "segment", "key", "begins", "n"],
            )

    return run


def ranks(data: np.ndarray, length: int) -> tuple[np.ndarray, int]:
    """Ranks of all suffixes by their first h bytes, and h: the largest power
    of 2 (from 8) that is at most ``length``.

    Larsson-Sadakane refinement: suffixes sorted by h bytes are sorted by 2h
    through the ranks of the suffixes h further on. Only suffixes that are not
    yet alone in their group take part.
    """
    padded = np.concatenate([data, np.zeros(length + 8, np.uint8)])
    n, h = len(data) + length, 8
    keys = np.zeros(n, np.uint64)
    for i in range(8):
        keys = (keys << np.uint64(8)) | padded[i : i + n]
    order = np.argsort(keys)
    sorted_keys = keys[order]
    group = np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])
    place = np.arange(n)
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(group, place, 0))
    while 2 * h <= length:
        sizes = np.bincount(rank, minlength=n)
        open_ = np.flatnonzero(sizes[rank] > 1)
        open_ = open_[open_ < n - h]
        both = (rank[open_] << 32) | rank[open_ + h]
        order = np.argsort(both)
        open_, both = open_[order], both[order]
        place = np.arange(len(both))
        old = np.ones(len(both), bool)
        old[1:] = (both[1:] >> 32) != (both[:-1] >> 32)
        new = np.ones(len(both), bool)
        new[1:] = both[1:] != both[:-1]
        moved = np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(np.where(old, place, 0))
        rank[open_] += moved
        h *= 2
    return rank, h


def repeated(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the strings of ``length`` bytes at ``starts`` occur twice."""
    rank, h = ranks(data, length)
    pair = (rank[starts] << 32) | rank[starts + length - h]
    _, where, counts = np.unique(pair, return_inverse=True, return_counts=True)
    return counts[where] > 1


def _pieces(length: int):
    """The bytes of the listed segments of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text.blocks(batches):
            raw = data.tobytes()
            found = [
                (s["anchor"], s["segment"], s["shard"], s["split"], raw[at + s["begin"] : at + s["begin"] + s["n"] + length - 1])
                for at, wanted in zip(offsets[:-1].tolist(), rows.column("wanted").to_pylist(), strict=True)
                for s in wanted
            ]
            anchor, segment, shard, split, piece = zip(*found, strict=True) if found else ([],) * 5
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchor, pa.int64()),
                    pa.array(segment, pa.int64()),
                    pa.array(shard, pa.int64()),
                    pa.array(split, pa.bool_()),
                    pa.array(piece, pa.binary()),
                ],
                names=["anchor", "segment", "shard", "split", "piece"],
            )

    return run


def _compared(length: int):
    """Ranges of repeated starts in each segment, and for split anchors the
    hash of every string."""

    def compare(rows: list[dict]) -> pa.RecordBatch:
        sizes = np.array([len(r["piece"]) for r in rows])
        data = np.frombuffer(b"".join(r["piece"] for r in rows), np.uint8)
        begins, counts = np.cumsum(sizes) - sizes, sizes - length + 1
        starts, owner = text.spread(begins, counts), np.repeat(np.arange(len(rows)), counts)
        found = np.flatnonzero(repeated(data, starts, length))
        new = np.ones(len(found), bool)
        new[1:] = (np.diff(found) != 1) | (owner[found[1:]] != owner[found[:-1]])
        first = np.flatnonzero(new)
        n = np.diff(np.append(first, len(found)))
        own, at = owner[found[first]], starts[found[first]]
        split = np.flatnonzero(np.array([r["split"] for r in rows])[owner])
        hashes = text.gram_hashes(data, length)[starts[split]].view(np.int64)
        own, at = np.append(own, owner[split]), np.append(at, starts[split])
        n = np.append(n, np.ones(len(split), np.int64))
        return pa.RecordBatch.from_arrays(
            [
                pa.array([rows[i]["anchor"] for i in own], pa.int64()),
                pa.array([rows[i]["segment"] for i in own], pa.int64()),
                pa.array(at - begins[own]),
                pa.array(n),
                pa.array([None] * len(first) + hashes.tolist(), pa.int64()),
            ],
            names=["anchor", "segment", "at", "count", "string"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for rows in batches:
            for row in rows.to_pylist():
                if size >= SHARD_BYTES and (row["anchor"], row["shard"]) != (held[-1]["anchor"], held[-1]["shard"]):
                    yield compare(held)
                    held, size = [], 0
                held.append(row)
                size += len(row["piece"])
        if held:
            yield compare(held)

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text.blocks(batches):
        raw, sizes, spans, kept = data.tobytes(), np.diff(offsets), [], []
        for lo, hi, ranges in zip(offsets[:-1], offsets[1:], rows.column("ranges").to_pylist(), strict=True):
            merged, parts, done = [], [], 0
            for begin, end in sorted((r["begin"], r["end"]) for r in ranges or ()):
                if merged and begin <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], end)
                else:
                    merged.append({"begin": begin, "end": end})
            for span in merged:
                parts.append(raw[lo + done : lo + span["begin"]])
                done = span["end"]
            spans.append(merged)
            kept.append(b"".join([*parts, raw[lo + done : hi]]))
        kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(sizes), pa.array(spans, kind), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "spans", "kept"],
        )


def remove_repeats(docs: DataFrame, length: int = LENGTH, most_segments: int = MOST_SEGMENTS) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also
    starts anywhere else, in the same document or another.

    ``docs`` needs doc_id and text; other columns are ignored. Returns for each
    row doc_id, n_bytes (of its text in UTF-8), spans (the removed byte ranges,
    begin and end) and kept (the remaining bytes, which may end within a
    character). All copies of a passage go. Null and short texts are returned
    whole. A repeated row is a copy of the other.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn(
        "key", F.xxhash64("doc_id", "text")
    )
    found = (
        keyed.select("key", "text")
        .mapInArrow(_segments(length), "anchor long, segment long, key long, begins array<long>, n long")
        .withColumn("anchors", F.sum(F.size("begins")).over(Window.partitionBy("anchor")))
    )
    found = durable(found.where("anchors > 1").drop("anchors"))
    kinds = durable(
        found.groupBy("anchor", "segment").agg(
            F.sum(F.size("begins")).alias("copies"),
            F.min(F.struct("key", F.col("begins")[0].alias("begin"), "n")).alias("one"),
        )
    )
    # Segments that are all equal need no comparison.
    mixed = (
        kinds.groupBy("anchor")
        .agg(F.count("*").alias("kinds"), F.min("copies").alias("fewest"))
        .where("kinds > 1 AND fewest = 1")
    )
    parts = f"1 + (kinds - 1) div {most_segments}"
    wanted = (
        kinds.join(mixed, "anchor")
        .select("one.*", "anchor", "segment", F.expr(f"pmod(segment, {parts})").alias("shard"), F.expr(f"{parts} > 1").alias("split"))
        .groupBy("key")
        .agg(F.collect_list(F.struct("anchor", "segment", "shard", "split", "begin", "n")).alias("wanted"))
    )
    compared = durable(
        keyed.select("key", "text")
        .dropDuplicates(["key"])
        .join(wanted, "key")
        .mapInArrow(_pieces(length), "anchor long, segment long, shard long, split boolean, piece binary")
        .repartition("anchor", "shard")
        .sortWithinPartitions("anchor", "shard")
        .mapInArrow(_compared(length), "anchor long, segment long, at long, count long, string long")
    )
    strings = compared.where("string IS NOT NULL")
    twice = strings.groupBy("string").agg(F.count("*").alias("times")).where("times > 1").select("string")
    marks = (
        compared.where("string IS NULL")
        .drop("string")
        .union(strings.join(twice, "string").select("anchor", "segment", "at", "count"))
        .union(kinds.where("copies > 1").select("anchor", "segment", F.lit(0), "one.n"))
    )
    begin = F.col("begin") + F.col("at")
    ranges = (
        found.drop("n")
        .join(marks, ["anchor", "segment"])
        .withColumn("begin", F.explode("begins"))
        .groupBy("key")
        .agg(F.collect_set(F.struct(begin.alias("begin"), (begin + F.col("count") + (length - 1)).alias("end"))).alias("ranges"))
    )
    return keyed.join(ranges, "key", "left").mapInArrow(
        _cut, "doc_id long, n_bytes long, spans array<struct<begin: long, end: long>>, kept binary"
    )
