"""How the tokens of two tokenizers go together over a corpus.

Texts are shuffled by their full text first, so that each distinct one is
encoded and aligned once, however many documents hold it; what it adds to
corpus-wide counts is weighted by the number of its copies.

Both tokenizers encode the same bytes, a space and the text. Offsets where a
token of each ends cut them into groups, and two tokens are linked if they share
a byte. Links are counted for each pair of ids over all documents.

A task packs the links of many texts into a unit, which names each of its pairs
once. Pairs ask for their counts by unit, so the rows sent grow with the texts
while no task needs the table of all pairs.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestlog.llm import text
from nestlog.llm.lineage import durable

UNIT_LINKS = 2_000_000
_BLOCK_BYTES = 2 << 20
_REMEMBERED = 1_000_000
_ENCODED_AT_ONCE = 10_000
_SPACE = 0x20

_TEXTS = "keys array<binary>, n_a array<long>, n_b array<long>, n_groups array<long>, digests array<string>"
_UNIT = f"unit long, {_TEXTS}, n_links array<long>, pairs binary, amounts binary, links binary"


# Bytes that surely start no white space.
_VISIBLE = np.ones(256, bool)
_VISIBLE[[*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False


def _starts(data: np.ndarray, offsets: np.ndarray, spaces: np.ndarray) -> np.ndarray:
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    cut[1:-1][spaces] = True
    return np.flatnonzero(cut[:-1])


def byte_level_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut for byte-level BPE: a space before a visible
    character belongs to that character alone."""
    return _starts(data, offsets, np.append((data[1:-1] == _SPACE) & _VISIBLE[data[2:]], False))


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut for sentencepiece BPE: no piece holds a space
    behind another character."""
    return _starts(data, offsets, (data[1:] == _SPACE) & (data[:-1] != _SPACE))


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values, and the index of every value among them."""
    found = pa.array(values).dictionary_encode()
    kinds, index = found.dictionary.to_numpy(), found.indices.to_numpy()
    order = np.argsort(kinds)
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    return kinds[order], place[index]


class Vocabulary:
    """A tokenizer that remembers the ids of words, and the bytes of its tokens.

    A word is what lies between two of the ``starts``; ``encode`` gives the ids
    of each of a list.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], starts: Callable, tokens: list[bytes]) -> None:
        self.encode_words, self.starts = encode, starts
        self.length = np.array([len(t) for t in tokens], np.int64)
        self.begin = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.forget()

    def forget(self) -> None:
        self.words, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.at, self.n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int64)

    def _learn(self, words: np.ndarray, texts: list[str]) -> None:
        some = [self.encode_words(texts[i : i + _ENCODED_AT_ONCE]) for i in range(0, len(texts), _ENCODED_AT_ONCE)]
        found = sum(some, [])
        n = np.array([len(ids) for ids in found], np.int64)
        self.at = np.concatenate([self.at, len(self.ids) + np.cumsum(n) - n])
        self.n = np.concatenate([self.n, n])
        self.ids = np.concatenate([self.ids, np.array([i for ids in found for i in ids], np.int64)])
        between = np.searchsorted(self.words, words)
        self.place = np.insert(self.place, between, np.arange(len(self.place), len(self.place) + len(words)))
        self.words = np.insert(self.words, between, words)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block, and how many each has."""
        starts = self.starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        words, index = distinct(text.run_hashes(data, starts, ends))
        if len(self.words) > _REMEMBERED:
            self.forget()
        new = np.ones(len(words), bool)
        if len(self.words):
            new = self.words[np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)] != words
        if new.any():
            first = np.empty(len(words), np.int64)
            first[index] = np.arange(len(index))
            raw = data.tobytes()
            self._learn(words[new], [raw[starts[i] : ends[i]].decode() for i in first[new]])
        word = self.place[np.searchsorted(self.words, words)][index]
        n = self.n[word]
        before = np.concatenate([[0], np.cumsum(n)])[np.searchsorted(starts, offsets)]
        return self.ids[text.spread(self.at[word], n)], np.diff(before)


def byte_level_vocabulary(path: str) -> Vocabulary:
    """A byte-level BPE file of the tokenizers library. Its special tokens have
    no meaning inside texts."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    # Visible bytes stand for themselves, the others for characters from U+0100.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    byte = {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
    tokens = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return Vocabulary(
        lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)],
        byte_level_starts,
        [bytes(byte[c] for c in t if c in byte) for t in tokens],
    )


def piece_vocabulary(path: str) -> Vocabulary:
    """A model of the sentencepiece library that puts a space before a text and
    falls back to bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    tokens = [
        bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
        for i, p in enumerate(model.id_to_piece(list(range(model.get_piece_size()))))
    ]
    lone = [model.piece_to_id("▁")]

    def encode(words: list[str]) -> list[list[int]]:
        """The model adds the first space by itself, but not to an empty text."""
        found = model.encode([w[1:] for w in words], num_threads=1)
        return [ids or lone for ids in found]

    return Vocabulary(encode, piece_starts, tokens)


_vocabularies: dict[tuple[str, str], tuple[Vocabulary, Vocabulary]] = {}


def _both(byte_level: str, pieces: str) -> tuple[Vocabulary, Vocabulary]:
    """The same two for all tasks of a worker process."""
    if (byte_level, pieces) not in _vocabularies:
        _vocabularies[byte_level, pieces] = byte_level_vocabulary(byte_level), piece_vocabulary(pieces)
    return _vocabularies[byte_level, pieces]


def _same_bytes(vocabulary: Vocabulary, ids: np.ndarray, n: np.ndarray, data: np.ndarray, sizes: np.ndarray):
    """Which texts are exactly the bytes of their tokens."""
    length = vocabulary.length[ids]
    doc = np.repeat(np.arange(len(n)), n)
    same = np.bincount(doc, weights=length, minlength=len(n)) == sizes
    ids, length = ids[same[doc]], length[same[doc]]
    joined = vocabulary.bytes[text.spread(vocabulary.begin[ids], length)]
    wrong = np.repeat(np.arange(len(n)), np.where(same, sizes, 0))[joined != data[np.repeat(same, sizes)]]
    same[wrong] = False
    return same


def _decimals(count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """0 to ``count`` - 1 in decimal, each with a comma behind it: the bytes,
    where each starts and its length."""
    numbers = [b"%d," % i for i in range(count)]
    length = np.array([len(x) for x in numbers])
    return np.frombuffer(b"".join(numbers), np.uint8), np.cumsum(length) - length, length


class Aligned:
    """The alignment of a block of texts whose tokens join to the same bytes."""

    def __init__(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, edges: np.ndarray):
        """``ends_*`` are offsets in the block at which tokens end, ``edges``
        those at which its texts start, and the length of the block."""
        self.a, self.b = a, b
        # For each offset, how many tokens and groups have ended there.
        marks = np.zeros((2, edges[-1] + 1), bool)
        marks[0, ends_a] = marks[1, ends_b] = True
        ended_b, groups = np.cumsum(marks[1], dtype=np.int32), np.cumsum(marks[0] & marks[1], dtype=np.int32)
        self.group_a, self.group_b = groups[ends_a - 1], groups[ends_b - 1]
        self.n_groups = np.diff(groups[edges]).astype(np.int64)
        first = ended_b[np.concatenate([[0], ends_a[:-1]])]
        n = ended_b[ends_a - 1] - first + 1
        self.link_a, self.link_b = np.repeat(a, n), b[text.spread(first, n)]
        self.token_edges = np.cumsum(marks[0], dtype=np.int32)[edges], ended_b[edges]
        self.n_links = np.diff(np.concatenate([[0], np.cumsum(n)])[self.token_edges[0]])

    def digests(self, decimals: tuple[np.ndarray, np.ndarray, np.ndarray]) -> list[str]:
        """The sha256 of each text's groups, written as "a1,a2|b1;a3|b2,b3"."""
        written, starts, lengths = decimals
        n_groups = self.group_a[-1] + 1
        until_a = np.cumsum(np.bincount(self.group_a, minlength=n_groups))
        until_b = np.cumsum(np.bincount(self.group_b, minlength=n_groups))
        # A token stands behind those of earlier groups, and b behind a.
        ids = np.empty(len(self.a) + len(self.b), np.int64)
        ids[np.arange(len(self.a)) + np.concatenate([[0], until_b])[self.group_a]] = self.a
        ids[np.arange(len(self.b)) + until_a[self.group_b]] = self.b
        length = lengths[ids]
        ends = np.concatenate([[0], np.cumsum(length)])
        out = written[text.spread(starts[ids], length)]
        out[ends[until_a + until_b] - 1] = ord(";")
        out[ends[until_a + np.concatenate([[0], until_b[:-1]])] - 1] = ord("|")
        cuts = ends[self.token_edges[0] + self.token_edges[1]]
        raw = out.tobytes()
        return [hashlib.sha256(raw[i : j - 1]).hexdigest() for i, j in zip(cuts[:-1], cuts[1:], strict=True)]


def _units(byte_level: str, pieces: str, unit_links: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        a_words, b_words = _both(byte_level, pieces)
        width = np.uint64(len(b_words.length))
        decimals = _decimals(max(len(a_words.length), len(b_words.length)))
        unit = TaskContext.get().partitionId() << 32
        held: list[tuple] = []

        def packed() -> pa.RecordBatch:
            columns = [np.concatenate(c) if isinstance(c[0], np.ndarray) else sum(c, []) for c in zip(*held, strict=True)]
            keys, n_a, n_b, n_groups, digests, n_links, links, weights = columns
            pairs, index = distinct(links)
            amounts = np.bincount(index, weights).astype(np.int64)
            small = np.uint16 if len(pairs) <= 1 << 16 else np.uint32
            one = lambda values, kind: pa.array([values], pa.list_(kind))
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([unit]),
                    one(keys, pa.binary()),
                    *(one(n, pa.int64()) for n in (n_a, n_b, n_groups)),
                    one(digests, pa.string()),
                    one(n_links, pa.int64()),
                    *(pa.array([x.tobytes()], pa.binary()) for x in (pairs, amounts, index.astype(small))),
                ],
                names=["unit", "keys", "n_a", "n_b", "n_groups", "digests", "n_links", "pairs", "amounts", "links"],
            )

        for rows, data, offsets in text.blocks(batches, size=_BLOCK_BYTES):
            data = np.insert(data, offsets[:-1], _SPACE)
            offsets = offsets + np.arange(len(offsets))
            sizes = np.diff(offsets)
            a, n_a = a_words.encode(data, offsets)
            b, n_b = b_words.encode(data, offsets)
            same = _same_bytes(a_words, a, n_a, data, sizes) & _same_bytes(b_words, b, n_b, data, sizes)
            if not same.any():
                continue
            a, b = a[np.repeat(same, n_a)], b[np.repeat(same, n_b)]
            edges = np.concatenate([[0], np.cumsum(sizes[same])])
            aligned = Aligned(a, b, np.cumsum(a_words.length[a]), np.cumsum(b_words.length[b]), edges)
            kept = rows.filter(pa.array(same))
            links = aligned.link_a.astype(np.uint64) * width + aligned.link_b.astype(np.uint64)
            weights = np.repeat(kept.column("copies").to_numpy(), aligned.n_links)
            held.append(
                (
                    kept.column("key").to_pylist(),
                    n_a[same],
                    n_b[same],
                    aligned.n_groups,
                    aligned.digests(decimals),
                    aligned.n_links,
                    links,
                    weights,
                )
            )
            if sum(len(h[6]) for h in held) >= unit_links:
                yield packed()
                unit, held = unit + 1, []
        if held:
            yield packed()

    return run


def _amounts(width: int):
    """How often the texts of each unit link each pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for unit, pairs, amounts in zip(*(rows.column(c).to_pylist() for c in ("unit", "pairs", "amounts")), strict=True):
                pairs = np.frombuffer(pairs, np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(pairs), unit)),
                        pa.array((pairs // np.uint64(width)).astype(np.int32)),
                        pa.array((pairs % np.uint64(width)).astype(np.int32)),
                        pa.array(np.frombuffer(amounts, np.int64)),
                    ],
                    names=["unit", "a", "b", "amount"],
                )

    return run


def _measured(width: int):
    """The measures of each text of a unit, from the counts of its pairs."""

    def run(units: pa.Table, counts: pa.Table) -> pa.Table:
        row = {c: units.column(c)[0] for c in units.column_names}
        pairs = counts.column("a").to_numpy().astype(np.uint64) * np.uint64(width)
        order = np.argsort(pairs + counts.column("b").to_numpy().astype(np.uint64))
        # Every pair of the unit has a count, and both are now in one order.
        wide = len(order) > 1 << 16
        links = np.frombuffer(row["links"].as_buffer(), np.uint32 if wide else np.uint16)
        texts = {c: pc.list_flatten(units.column(c)).combine_chunks() for c in ("keys", "n_a", "n_b", "n_groups", "n_links", "digests")}
        starts = np.cumsum(texts["n_links"].to_numpy()) - texts["n_links"].to_numpy()
        total = lambda name: np.add.reduceat(counts.column(name).to_numpy()[order].astype(np.int64)[links], starts)
        return pa.table(
            {
                "key": texts["keys"],
                **{c: texts[c] for c in ("n_a", "n_b", "n_groups", "n_links")},
                "n_best": total("best"),
                "count_sum": total("count"),
                "groups_sha256": texts["digests"],
            }
        )

    return run


_MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def _pair_counts(asked: DataFrame) -> DataFrame:
    """Each pair of ids with the number of its links and whether no other id
    ``a`` has more with its ``b`` (1 or 0)."""
    counts = asked.groupBy("a", "b").agg(F.sum("amount").alias("count"))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    return counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).cast("long").alias("best"))


def _packed_units(docs: DataFrame, byte_level: str, pieces: str, unit_links: int) -> DataFrame:
    texts = docs.select(F.col("text").cast("string").alias("text")).where("text != ''")
    distinct = texts.groupBy("text").agg(F.count("*").alias("copies"))
    distinct = distinct.select("text", "copies", F.unhex(F.sha2("text", 256)).alias("key"))
    return durable(distinct.mapInArrow(_units(byte_level, pieces, unit_links), _UNIT))


def _asked(units: DataFrame, width: int) -> DataFrame:
    return units.select("unit", "pairs", "amounts").mapInArrow(_amounts(width), "unit long, a int, b int, amount long")


def _width(pieces: str) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=pieces).get_piece_size()


def pair_counts(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How often tokens of both tokenizers share text: a, b (ids), count (links
    over all documents) and best (1 if no other a has more links with b)."""
    return _pair_counts(_asked(_packed_units(docs, byte_level, pieces, UNIT_LINKS), _width(pieces)))


def align(
    docs: DataFrame, byte_level: str, pieces: str, unit_links: int = UNIT_LINKS
) -> DataFrame:
    """How well two tokenizations of each document go together.

    ``docs`` needs doc_id and text; other columns are ignored. ``byte_level`` is
    a byte-level BPE file of the tokenizers library (a), ``pieces`` a model of
    the sentencepiece library (b). Returns one row for each row: doc_id, n_a and
    n_b (tokens), n_groups, n_links, n_best (links whose pair is the most
    frequent one of its b over all documents, ties included), count_sum (the
    corpus-wide counts of its links, added up) and groups_sha256 (of the ids by
    group, as "a1,a2|b1;a3|b2,b3").

    Null and empty texts, and texts that a tokenizer doesn't give back byte for
    byte, have no tokens: their numbers are 0 and the digest is ''. Repeated
    rows count each time.
    """
    width = _width(pieces)
    units = _packed_units(docs, byte_level, pieces, unit_links)
    asked = _asked(units, width)
    answers = asked.join(_pair_counts(asked), ["a", "b"]).select("unit", "a", "b", "count", "best")
    schema = "key binary, " + ", ".join(f"{c} long" for c in _MEASURES) + ", groups_sha256 string"
    measured = (
        units.drop("pairs", "amounts").groupBy("unit").cogroup(answers.groupBy("unit")).applyInArrow(_measured(width), schema)
    )
    own = docs.select(F.col("doc_id").cast("long"), F.unhex(F.sha2(F.col("text").cast("string"), 256)).alias("key"))
    return own.join(measured, "key", "left").select(
        "doc_id",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in _MEASURES),
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"),
    )
