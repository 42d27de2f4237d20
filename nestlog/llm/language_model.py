"""Perplexity under an interpolated Kneser-Ney model with modified discounts.

The text is kept as blocks of a few million tokens. The n-grams of a block are a
sorted array of 64-bit hashes with an array of counts beside it. To learn the
counts of the whole corpus, each block sends its arrays, cut by hash range, to
the shards of the model; a shard merges what it gets and answers each block with
the totals of the hashes that the block asked for. A worker thus maps the part
of the model that its block needs straight from the Arrow buffers it receives,
in the order of its own sorted n-grams. No worker holds the whole model, and what is
sent grows in proportion to the corpus.

Counts are needed from the longest n-grams down: each distinct n-gram counts
once for the n-gram without its first word (Kneser-Ney's continuation count),
and once among those that follow its context.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestlog.llm import text
from nestlog.llm.lineage import durable

ORDER = 5
BLOCK_BYTES = 8 << 20
_BEGIN, _END = np.uint64(1), np.uint64(2)

_BLOCKS = "block long, docs binary, lengths binary, learn binary, words binary, tokens binary"
_ASKED = "shard int, block long, keys binary, counts binary"
_ANSWERS = "block long, shard int, totals binary, owned binary, summary array<long>"

# Columns of the counts of n-grams shorter than the longest: continuations, and
# as a context the n-grams that follow once, twice, more often, and their sum.
_CONTINUED, _ONCE, _TWICE, _OFTEN, _FOLLOWED, _SEEN = range(6)


def _pack(values: np.ndarray) -> bytes:
    """Length and compressed bytes of an array of small integers. All lowest
    bytes come first, then all second ones, as most of the others are 0."""
    raw = np.ascontiguousarray(values, np.int32).view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def _unpack(data: bytes, columns: int = 1) -> np.ndarray:
    raw = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(4, -1).T).view(np.int32).reshape(columns, -1)


def _pack_keys(keys: np.ndarray) -> bytes:
    """Length and compressed bytes of sorted keys. The steps from key to key
    have few high bits, which come apart from the others."""
    steps = np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(steps).to_bytes(8, "little") + pa.compress(steps, codec="zstd", asbytes=True)


def _unpack_keys(data: bytes) -> np.ndarray:
    raw = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    steps = np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
    return np.cumsum(steps, dtype=np.uint64)


def _to_blocks(order: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32
        for rows, data, offsets in text.blocks(batches, size=size):
            hashes, _, _, first = text.words(data, offsets, text.NOT_SPACE)
            n = np.diff(first)
            lengths = n + order
            ends = np.cumsum(lengths)
            words = np.full(ends[-1], _BEGIN)
            words[text.spread(ends - lengths + order - 1, n)] = hashes
            words[ends - 1] = _END
            distinct, _, tokens = text.grouped(words)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([block]),
                    pa.array([rows.column("doc_id").fill_null(-1).to_numpy().tobytes()], pa.binary()),
                    pa.array([lengths.astype(np.int64).tobytes()], pa.binary()),
                    pa.array([rows.column("learn").to_numpy(zero_copy_only=False).tobytes()], pa.binary()),
                    pa.array([distinct.tobytes()], pa.binary()),
                    pa.array([_pack(tokens)], pa.binary()),
                ],
                names=["block", "docs", "lengths", "learn", "words", "tokens"],
            )
            block += 1

    return run


class _Block:
    """The tokens of a block, and the n-grams that end at each."""

    def __init__(self, row: dict, order: int) -> None:
        self.docs = np.frombuffer(row["docs"], np.int64)
        self.lengths = np.frombuffer(row["lengths"], np.int64)
        self.distinct, self.tokens = np.frombuffer(row["words"], np.uint64), _unpack(row["tokens"])[0]
        self.words = self.distinct[self.tokens]
        begins = np.cumsum(self.lengths) - self.lengths
        counts = self.lengths - order + 1
        self.real = text.spread(begins + order - 1, counts)
        self.first = np.cumsum(counts) - counts
        self.learnt = np.repeat(np.frombuffer(row["learn"], bool), counts)
        self.grams = [np.zeros(0), self.words]
        for _ in range(order - 1):
            longer = np.zeros_like(self.words)
            longer[1:] = text.mix(self.grams[-1][:-1] * np.uint64(0xD6E8FEB86659FD93) + self.words[1:])
            self.grams.append(longer)

    def level(self, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The sorted distinct n-grams of k words, contexts included; where
        each is found; and for each token the index of the one it ends."""
        if k == 1:
            return self.distinct, np.zeros(0, int), self.tokens
        at = self.real
        if k < len(self.grams) - 1:
            wanted = np.zeros(len(self.words), bool)
            wanted[self.real] = wanted[self.real - 1] = True
            at = np.flatnonzero(wanted)
        keys, where, index = text.grouped(self.grams[k][at])
        places = np.zeros(len(self.words), np.int64)
        places[at] = index
        return keys, at[where], places


def _ask(block: int, keys: np.ndarray, counts: np.ndarray, shard_bits: int) -> pa.RecordBatch:
    """Cut sorted keys and the columns of their counts by hash range."""
    edges = [*(i << (64 - shard_bits) for i in range(1, 1 << shard_bits))]
    cuts = [0, *np.searchsorted(keys, np.array(edges, np.uint64)).tolist(), len(keys)]
    parts = [(s, a, b) for s, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
    return pa.RecordBatch.from_arrays(
        [
            pa.array([s for s, _, _ in parts], pa.int32()),
            pa.array([block] * len(parts), pa.int64()),
            pa.array([_pack_keys(keys[a:b]) for _, a, b in parts], pa.binary()),
            pa.array([_pack(counts[:, a:b]) for _, a, b in parts], pa.binary()),
        ],
        names=["shard", "block", "keys", "counts"],
    )


def _asked_longest(order: int, shard_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for row in rows.to_pylist():
                block = _Block(row, order)
                keys, _, places = block.level(order)
                counts = np.bincount(places[block.real[block.learnt]], minlength=len(keys))
                yield _ask(row["block"], keys, counts[None], shard_bits)

    return run


def _merged(columns: int):
    """Sum the counts of equal keys of a shard and answer every block."""

    def answer(shard: int, rows: list[dict]) -> pa.RecordBatch:
        sent = [_unpack_keys(r["keys"]) for r in rows]
        sizes, keys = [len(k) for k in sent], np.concatenate(sent)
        counts = np.concatenate([_unpack(r["counts"], columns) for r in rows], axis=1)
        distinct, first, at = text.grouped(keys)
        totals = np.stack([np.bincount(at, weights=c, minlength=len(distinct)) for c in counts]).astype(np.int64)
        # One block speaks for each n-gram when shorter ones are counted.
        owned = np.zeros(len(keys), bool)
        owned[first] = True
        main = totals[0]
        summary = [int((main == i).sum()) for i in (1, 2, 3, 4)] + [int((main >= 3).sum()), int(main.sum())]
        summary += [int(totals[-1].sum()), int((totals[-1] > 0).sum())]
        cuts = np.cumsum(sizes)[:-1]
        parts = np.split(totals[:, at], cuts, axis=1)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([r["block"] for r in rows], pa.int64()),
                pa.array([shard] * len(rows), pa.int32()),
                pa.array([_pack(p) for p in parts], pa.binary()),
                pa.array([np.packbits(o).tobytes() for o in np.split(owned, cuts)], pa.binary()),
                pa.array([summary] + [None] * (len(rows) - 1), pa.list_(pa.int64())),
            ],
            names=["block", "shard", "totals", "owned", "summary"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held = None, []
        for rows in batches:
            for row in rows.to_pylist():
                if row["shard"] != shard and held:
                    yield answer(shard, held)
                    held = []
                shard = row["shard"]
                held.append(row)
        if held:
            yield answer(shard, held)

    return run


def _level(answers: list[dict], columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Totals and ownership of a block's keys, in order of the keys."""
    totals = [_unpack(a["totals"], columns) for a in answers]
    owned = [
        np.unpackbits(np.frombuffer(a["owned"], np.uint8), count=t.shape[1]).astype(bool)
        for a, t in zip(answers, totals, strict=True)
    ]
    return np.concatenate(totals, axis=1), np.concatenate(owned)


def _columns(k: int, order: int) -> int:
    return 1 if k == order else 6 if k == 1 else 5


def _asked_shorter(k: int, order: int, shard_bits: int):
    """Count n-grams of k words from the totals of those with one more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for row in rows.to_pylist():
                block = _Block(row, order)
                totals, owned = _level(row[f"level{k + 1}"], _columns(k + 1, order))
                _, where, _ = block.level(k + 1)
                speaks = owned & (totals[0] > 0)
                where, count = where[speaks], totals[0][speaks]
                keys, _, places = block.level(k)
                tail, head = places[where], places[where - 1]
                size = len(keys)
                columns = [np.bincount(tail, minlength=size)]
                columns += [np.bincount(head[c], minlength=size) for c in (count == 1, count == 2, count > 2)]
                columns += [np.bincount(head, weights=count, minlength=size)]
                if k == 1:
                    columns += [np.bincount(places[block.real[block.learnt]], minlength=size)]
                yield _ask(row["block"], keys, np.stack(columns), shard_bits)

    return run


def discounts(summary: list[int]) -> np.ndarray:
    """What to take off a count of 0, 1, 2 and 3 or more, from the numbers of
    n-grams with a count of 1, 2, 3 and 4."""
    n = np.array(summary[:4], float)
    if (n == 0).any():
        return np.array([0, 0.5, 0.75, 0.9])
    share = n[0] / (n[0] + 2 * n[1])
    steps = np.arange(1, 4)
    return np.array([0, *np.clip(steps - (steps + 1) * share * n[1:] / n[:-1], 0.01, steps - 0.01)])


def _scored(order: int, summaries: dict[int, list[int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *_, tokens_learnt, distinct = summaries[1]
        for rows in batches:
            for row in rows.to_pylist():
                block = _Block(row, order)
                chance = np.full(len(block.real), 1 / (distinct + 1))
                context = None
                for k in range(1, order + 1):
                    totals, _ = _level(row[f"level{k}"], _columns(k, order))
                    (_, _, places), less = block.level(k), discounts(summaries[k])
                    own = places[block.real]
                    count = totals[0][own]
                    if k == 1:
                        ones, twos, _, _, often, total = summaries[1][:6]
                        followers, total = np.array([[ones], [twos], [often]]), np.array([total])
                        seen = totals[_SEEN][own]
                    else:
                        followers, total = context[_ONCE : _OFTEN + 1], context[_FOLLOWED]
                    rest = less[1:] @ followers
                    kept = np.maximum(count - less[np.minimum(count, 3)], 0)
                    chance = np.where(total > 0, (kept + rest * chance) / np.maximum(total, 1), chance)
                    if k < order:
                        context = totals[:, places[block.real - 1]]
                base = np.log10((seen + 1) / (tokens_learnt + distinct + 1))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(block.docs),
                        pa.array(block.lengths - order + 1),
                        pa.array(np.add.reduceat((seen > 0).astype(np.int64), block.first)),
                        pa.array([tokens_learnt] * len(block.docs), pa.int64()),
                        pa.array(np.add.reduceat(base, block.first)),
                        pa.array(np.add.reduceat(np.log10(chance), block.first)),
                    ],
                    names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    return run


def perplexity(docs: DataFrame, order: int = ORDER, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every document with a model learnt from those marked ``learn``.

    ``docs`` needs doc_id, text and learn (boolean; null is false); other
    columns are ignored. Tokens are the lower-cased words between white space
    and one end for each document. Returns for each row doc_id, n_tokens,
    n_known (tokens that occur in learnt documents), train_tokens, base_score
    (log10 probability under single words with one added to each count) and
    score (log10 probability under the model). A null or empty text has the
    end as its only token. A null doc_id is returned as -1. Repeated rows are
    scored, and learnt from, as often as they occur.
    """
    if order < 2:
        raise ValueError("the model needs an order of 2 or more")
    blocks = durable(
        docs.select(
            F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce("learn", F.lit(False)).alias("learn")
        ).mapInArrow(_to_blocks(order, block_bytes), _BLOCKS)
    )
    shard_bits = max(math.ceil(math.log2(max(blocks.count(), 1))), 1)
    levels, summaries = blocks, {}
    for k in range(order, 0, -1):
        if k == order:
            asked = blocks.mapInArrow(_asked_longest(order, shard_bits), _ASKED)
        else:
            asked = blocks.join(of_block, "block").mapInArrow(_asked_shorter(k, order, shard_bits), _ASKED)
        answers = durable(
            asked.repartition(1 << shard_bits, "shard")
            .sortWithinPartitions("shard", "block")
            .mapInArrow(_merged(_columns(k, order)), _ANSWERS)
        )
        summaries[k] = answers.agg(*(F.coalesce(F.sum(F.col("summary")[i]), F.lit(0)) for i in range(8))).first()
        of_block = answers.groupBy("block").agg(
            F.array_sort(F.collect_list(F.struct("shard", "totals", "owned"))).alias(f"level{k}")
        )
        levels = levels.join(of_block, "block")
    return levels.mapInArrow(
        _scored(order, {k: list(s) for k, s in summaries.items()}),
        "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
