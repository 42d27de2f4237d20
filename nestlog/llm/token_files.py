"""Token ids of documents in files that give access to any single token.

Ids are stored as directly addressable codes. Level 0 holds the lowest 8 bits
of every id; a bitmap tells which ids continue, level 1 holds the next 8 bits
of those, and so on. A directory counts the set bits before every 512, so the
place of an id on the next level is found by counting at most 512 bits, and
reading one token decodes nothing else.

A file set is a Parquet table with one row for each segment of about four
million tokens: the ids of its documents, where each ends, and the codes.
Parquet gives the segments Spark's commit protocol, and lets a reader fetch
only the segment it needs.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlog.llm import text

SEGMENT_TOKENS = 4_000_000
END_ID = 0
RANK_BITS = 512
_CACHED_PIECES = 3_000_000

_SEGMENTS = "shard int, ahead long, n_tokens long, doc_ids binary, doc_ends binary, codes array<binary>"


def encode(ids: np.ndarray) -> list[bytes]:
    """Levels of codes: for each the bytes, the bitmap and its rank directory."""
    ids, parts = ids.astype(np.uint32), []
    while True:
        more = ids > 0xFF
        bits = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS)) if len(more) else np.zeros(0, int)
        ranks = np.cumsum(counts) - counts
        parts += [(ids & 0xFF).astype(np.uint8).tobytes(), bits.tobytes(), ranks.astype(np.uint32).tobytes()]
        if not more.any():
            return parts
        ids = ids[more] >> 8


def token(codes: list[bytes], at: int) -> int:
    """The id at one position."""
    value = 0
    for level in range(0, len(codes), 3):
        low, bits, ranks = codes[level : level + 3]
        value |= low[at] << (8 * level // 3)
        if not bits[at >> 3] >> (at & 7) & 1:
            break
        begin = at // RANK_BITS * RANK_BITS
        before = int.from_bytes(bits[begin >> 3 : (at >> 3) + 1], "little") & ((1 << (at - begin)) - 1)
        at = int.from_bytes(ranks[4 * (at // RANK_BITS) :][:4], "little") + before.bit_count()
    return value


def decode(codes: list[bytes]) -> np.ndarray:
    """All ids of a segment, as unsigned 32-bit integers."""
    ids = np.frombuffer(codes[0], np.uint8).astype(np.uint32)
    at = np.arange(len(ids))
    for level in range(3, len(codes), 3):
        more = np.unpackbits(np.frombuffer(codes[level - 2], np.uint8), count=len(at), bitorder="little")
        at = at[more.astype(bool)]
        ids[at] |= np.frombuffer(codes[level], np.uint8).astype(np.uint32) << np.uint32(8 * level // 3)
    return ids


_ASCII_GRAPHIC = np.zeros(256, bool)
_ASCII_GRAPHIC[0x21:0x7F] = True
# Lead bytes beyond ASCII that start no white space.
_NO_SPACE = _ASCII_GRAPHIC.copy()
_NO_SPACE[[0xC3, 0xC4, 0xC5, *range(0xCE, 0xE0), *range(0xE4, 0xF5)]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_PUNCTUATION = _ASCII_GRAPHIC & ~_LETTER
_PUNCTUATION[[*range(ord("0"), ord("9") + 1), ord("'")]] = False


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where a text can be cut so that its parts encode to the same ids.

    Byte-level BPE never joins a visible character with a space after it, a
    letter with punctuation after it, or a lone line break with what stands
    around it. Apostrophes are left alone, since they may belong to the letters
    that follow.
    """
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    if len(data) > 2:
        followed = _NO_SPACE[data[2:]] & ~cut[2:-1]
        cut[1:-2] |= (data[1:-1] == 0x20) & followed
        cut[1:-1] |= _LETTER[data[:-1]] & _PUNCTUATION[data[1:]]
        lone = (data[1:-1] == 0x0A) & _ASCII_GRAPHIC[data[:-2]] & followed
        cut[1:-2] |= lone
        cut[2:-1] |= lone
    return np.flatnonzero(cut[:-1])


class PieceEncoder:
    """Encodes texts piece by piece and keeps what it has encoded.

    Natural text repeats most of its pieces, and the tokenizer costs far more
    than finding a piece again by its hash.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.at, self.length = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        if len(self.keys) > _CACHED_PIECES:
            self.clear()
        found = self._ids(pieces)
        length = np.array([len(x) for x in found], np.int64)
        flat = np.array([i for x in found for i in x], np.uint32)
        if self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(len(self.ids) + len(flat), np.uint32)])
        self.ids[self.used : self.used + len(flat)] = flat
        at = self.used + np.cumsum(length) - length
        self.used += len(flat)
        place = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, place, keys)
        self.at, self.length = np.insert(self.at, place, at), np.insert(self.length, place, length)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all documents of a block, and how many each has."""
        starts = piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data)).astype(np.int64)
        hashes = text.run_hashes(data, starts, ends)
        new, where = np.unique(hashes, return_index=True)
        if len(self.keys):
            place = np.minimum(np.searchsorted(self.keys, new), len(self.keys) - 1)
            missing = self.keys[place] != new
        else:
            missing = np.ones(len(new), bool)
        raw = data.tobytes()
        if missing.any():
            if len(self.keys) > _CACHED_PIECES:
                missing[:] = True
            self._learn(new[missing], [raw[starts[i] : ends[i]].decode() for i in where[missing]])
        place = np.searchsorted(self.keys, hashes)
        length = self.length[place]
        ids = self.ids[text.spread(self.at[place], length)]
        first = np.searchsorted(starts, offsets)
        before = np.concatenate([[0], np.cumsum(length)])[first]
        counts = np.diff(before)
        # A special token inside a text is one id and may hold a cut.
        marked = {
            int(np.searchsorted(offsets, at, side="right")) - 1
            for s in self.special
            for at in _places(raw, s)
        }
        if marked:
            parts = np.split(ids, before[1:-1])
            for d in marked:
                parts[d] = np.array(self._ids([raw[offsets[d] : offsets[d + 1]].decode()])[0], np.uint32)
            ids, counts = np.concatenate(parts), np.array([len(p) for p in parts])
        return ids, counts


def _places(raw: bytes, wanted: bytes) -> Iterator[int]:
    at = raw.find(wanted)
    while at >= 0:
        yield at
        at = raw.find(wanted, at + 1)


_encoders: dict[str, PieceEncoder] = {}


def _encoder(path: str) -> PieceEncoder:
    """One encoder for all tasks of a worker process."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def _segments(path: str, segment_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, ahead = TaskContext.get().partitionId(), 0
        docs, ids, counts, held = [], [], [], 0

        def packed() -> pa.RecordBatch:
            all_ids = np.concatenate(ids)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([shard], pa.int32()),
                    pa.array([ahead], pa.int64()),
                    pa.array([len(all_ids)], pa.int64()),
                    pa.array([np.concatenate(docs).tobytes()], pa.binary()),
                    pa.array([np.cumsum(np.concatenate(counts)).astype(np.int64).tobytes()], pa.binary()),
                    pa.array([encode(all_ids)], pa.list_(pa.binary())),
                ],
                names=["shard", "ahead", "n_tokens", "doc_ids", "doc_ends", "codes"],
            )

        for rows, data, offsets in text.blocks(batches):
            own, n = _encoder(path).encode(data, offsets)
            own = np.insert(own, np.cumsum(n), END_ID)
            docs.append(rows.column("doc_id").to_numpy())
            ids.append(own)
            counts.append(n + 1)
            held += len(own)
            if held >= segment_tokens:
                yield packed()
                ahead, held = ahead + held, 0
                docs, ids, counts = [], [], []
        if held:
            yield packed()

    return run


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, segment_tokens: int = SEGMENT_TOKENS
) -> None:
    """Encode every text and write the ids to ``path``, in order of doc_id.

    ``docs`` needs doc_id and text; other columns are ignored. ``tokenizer``
    is a tokenizer file of the tokenizers library with byte-level BPE. Each
    document's ids end with id 0; a null or empty text has that id alone.
    Rows that repeat a doc_id are all written, in order of their texts; rows
    without a doc_id are left out. An empty table writes no segment.
    """
    (
        docs.where("doc_id IS NOT NULL")
        .select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(_segments(tokenizer, segment_tokens), _SEGMENTS)
        .write.parquet(path)
    )


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for row in rows.to_pylist():
            ids = decode(row["codes"]).astype("<u4")
            ends = np.frombuffer(row["doc_ends"], np.int64)
            starts = np.concatenate([[0], ends[:-1]])
            crcs = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.frombuffer(row["doc_ids"], np.int64)),
                    pa.array(starts + row["before"]),
                    pa.array(ends - starts),
                    pa.array(crcs, pa.int64()),
                ],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def _with_offsets(segments: DataFrame) -> DataFrame:
    """Segments with ``before``, the number of tokens ahead of each.

    A segment knows its place in its shard; the sizes of the shards, one row
    for each task that wrote the files, give the rest.
    """
    shards = segments.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shards = shards.select("shard", F.expr("sum(total) OVER (ORDER BY shard) - total").alias("earlier"))
    return segments.join(F.broadcast(shards), "shard").withColumn("before", F.col("earlier") + F.col("ahead"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold for each document: doc_id, start (ids of all
    documents before it), n_tokens and ids_crc32 (of its ids as little-endian
    unsigned 32-bit integers)."""
    return _with_offsets(spark.read.schema(_SEGMENTS).parquet(path)).mapInArrow(
        _documents, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def read_token(spark: SparkSession, path: str, position: int) -> int:
    """The id at a position of the whole file set, from its segment alone."""
    segments = spark.read.schema(_SEGMENTS).parquet(path)
    at = F.lit(position)
    found = _with_offsets(segments).where((F.col("before") <= at) & (at < F.col("before") + F.col("n_tokens"))).first()
    if found is None:
        raise IndexError(position)
    return token([bytes(c) for c in found.codes], position - found.before)
