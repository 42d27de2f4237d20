"""Clusters, token alignment and personal data against plain Python.

All personal data, credentials and vectors here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest

from nestlog.llm import alignment, clusters, personal_data, queries

DOCS = "doc_id long, text string, source string, key long, spans long, unit long, cluster int"


def write(df, folder, name):
    df.write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


def brute_force_clusters(rows, k=8, rounds=10, size=64):
    kept = []
    for vec_id, v in rows:
        if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v):
            kept.append((vec_id, [math.floor(1024 * float(np.float32(x))) for x in v]))
    drawn = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in drawn[:k]]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda v: min((square(v, c), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        of = collections.defaultdict(list)
        for _, v in kept:
            of[nearest(v)[1]].append(v)
        for c, vs in of.items():
            centroids[c] = [sum(x) // len(vs) for x in zip(*vs, strict=True)]
    found = [(vec_id, *reversed(nearest(v))) for vec_id, v in kept]
    own = collections.Counter()
    for _, c, d in found:
        own[c] += d
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, own[c], sum(own.values()), digest[c]) for i, c, d in found)


def test_clusters_equal_brute_force(spark, folder):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.normal(size=64) / 8 + (i % 5) / 9).astype(np.float32).tolist()) for i in range(600)]
    rows += [(600 + i, rows[i % 3][1]) for i in range(30)]
    odd = [None, [], [0.5] * 63, [0.1] * 63 + [None], [0.1] * 63 + [math.nan], [math.inf] * 64, [0.0] * 64]
    rows += [(700 + i, v) for i, v in enumerate(odd)] + [(5, rows[5][1])]
    df = spark.createDataFrame([(*r, 1, b"c") for r in rows], "vec_id long, embedding array<float>, cluster int, cells binary")
    write(df.repartition(3), folder, "embeddings")
    found = queries.vector_clusters(spark, folder)
    assert sorted(map(tuple, found.collect())) == brute_force_clusters(rows)
    assert clusters.cluster_vectors(df.limit(0)).count() == 0
    few = df.where("vec_id IN (1, 2, 704)")
    assert sorted(map(tuple, clusters.cluster_vectors(few).collect())) == brute_force_clusters(
        [r for r in rows if r[0] in (1, 2, 704)]
    )


def test_cells_decide_only_what_the_distances_confirm():
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.normal(size=(4000, 64)) * 128).astype(np.int64)
    centroids = np.floor(rng.normal(size=(8, 64)) * 40).astype(np.int64)
    centroids[5] = centroids[2]
    cells = clusters.Cells(vectors.min(axis=0), vectors.max(axis=0))
    decided = cells.nearest(cells.of(vectors), centroids)
    exact = clusters.distances(vectors, centroids).argmin(axis=1)
    sure = decided >= 0
    assert (decided[sure] == exact[sure]).all()
    assert sure.mean() > 0.25
    assert not sure[exact == 2].any()


def brute_force_alignment(rows):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_model = Tokenizer.from_file(queries.byte_bpe())
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_file=queries.piece_bpe())
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(rest)}
    counts, aligned = collections.Counter(), []
    for doc_id, t in rows:
        a = a_model.encode(" " + (t or ""), add_special_tokens=False).ids
        b = b_model.encode(t or "")
        bytes_a = [bytes(byte[c] for c in a_model.id_to_token(i)) for i in a]
        bytes_b = [
            bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i)
            else b_model.id_to_piece(i).replace("▁", " ").encode()
            for i in b
        ]
        whole = (" " + (t or "")).encode()
        if not t or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            aligned.append((doc_id, [], [], [], []))
            continue
        ends_a, ends_b = np.cumsum([len(x) for x in bytes_a]), np.cumsum([len(x) for x in bytes_b])
        links = [
            (x, y)
            for x, i, m in zip(a, ends_a, bytes_a, strict=True)
            for y, j, n in zip(b, ends_b, bytes_b, strict=True)
            if i - len(m) < j and j - len(n) < i
        ]
        counts.update(links)
        groups, before = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            inside = lambda ids, ends: ",".join(str(x) for x, e in zip(ids, ends, strict=True) if before < e <= end)
            groups.append(f"{inside(a, ends_a)}|{inside(b, ends_b)}")
            before = end
        aligned.append((doc_id, a, b, groups, links))
    highest = collections.Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return sorted(
        (
            doc_id, len(a), len(b), len(groups), len(links),
            sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "",
        )
        for doc_id, a, b, groups, links in aligned
    )


def test_alignment_equals_brute_force(spark, folder):
    rng = random.Random(5)
    words = ["the", "einschätzung", "naïve", "tokenizers", "12345", "x" * 70, "don't", "(a);", "日本語", "🙂"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(30)]
    texts += ["a  b   c", " lead", "trail ", "\n\n tab\tx\r\n", "▁x", "<s>a</s> <|endoftext|> <0x41>", "x\x00y", " ", "  "]
    texts += [None, "", texts[0], texts[0], " ".join(rng.choices(words, k=300))]
    rows = list(enumerate(texts)) + [(None, "no id"), (3, texts[3])]
    df = spark.createDataFrame([(*r, "s", 1, 2, 3, 4) for r in rows], DOCS)
    write(df.repartition(3), folder, "documents")
    expected = [(-1 if r[0] is None else r[0], *r[1:]) for r in brute_force_alignment([(-1 if i is None else i, t) for i, t in rows])]
    found = queries.token_alignment(spark, folder).na.fill({"doc_id": -1})
    assert sorted(map(tuple, found.collect())) == expected
    small = alignment.align(df, queries.byte_bpe(), queries.piece_bpe(), unit_links=50).na.fill({"doc_id": -1})
    assert sorted(map(tuple, small.collect())) == expected
    assert alignment.align(df.limit(0), queries.byte_bpe(), queries.piece_bpe()).count() == 0


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain_patterns(t):
    """The four counted kinds by regular expressions over the whole text."""
    spans = []
    for order, (kind, pattern) in enumerate(
        {
            "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
        }.items()
    ):
        for m in re.finditer(pattern, t or ""):
            digits = re.sub("[^0-9]", "", m[0])
            right = {
                "email": True,
                "ip": kind != "ip" or all(re.fullmatch("0*(1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])", p) for p in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if right:
                spans.append((m.start(), order, kind, m.end()))
    return [(k, s, e) for s, _, k, e in sorted(spans)]


def test_personal_data_equals_patterns(spark, folder):
    rng = random.Random(6)
    parts = ["@", ".", "+", "-", " ", "_", "a", "b.c", "7", "0", "255", "1.2.3.4", "4111111111111111", "(", ")", "é🙂", "x@y.zz", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(3000)]
    texts += [None, "", "5" * 30_000, "1." * 20_000, "a" * 30_000 + "@", "0" * 6000 + ".1.1.1", "+1 (743) 555-3824."]
    rows = [(i, t, "s", 1, 2, 3, 4) for i, t in enumerate(texts)] + [(None, "a@b.cd", "s", 1, 2, 3, 4)]
    df = spark.createDataFrame(rows, DOCS)
    write(df, folder, "documents")
    for r in queries.personal_data_spans(spark, folder).where("doc_id IS NOT NULL").collect():
        expected = plain_patterns(texts[r.doc_id])
        written = ",".join(f"{k}:{s}:{e}" for k, s, e in expected)
        base = [s for s in r.spans.split(",") if s.split(":")[0] in ("email", "ip", "card", "phone")]
        assert ",".join(base) == written, texts[r.doc_id]
        assert r.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        kinds = collections.Counter(k for k, _, _ in expected)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(kinds[k] for k in ("email", "ip", "card", "phone"))
    assert personal_data.personal_data(df.limit(0)).count() == 0


def test_addresses_and_accounts_are_found_and_masked(spark):
    text = 'see https://ann:pw@files.example.com/a?b and token = "24be64439e3e49cf"; tokens: many, IBAN: DE00123456'
    assert [(personal_data.KINDS[k], text[s:e]) for s, k, e in personal_data.find(text)] == [
        ("address", "https://ann:pw@files.example.com/a?b"),
        ("email", "pw@files.example.com"),
        ("account", "24be64439e3e49cf"),
        ("account", "DE00123456"),
    ]
    assert personal_data.find("see https://example.com/a and the account of Ann") == []
    df = spark.createDataFrame([(1, text, "x"), (2, None, "y"), (3, "plain", "z")], "doc_id long, text string, spans string")
    masked = {r.doc_id: (r.text, r.spans) for r in personal_data.without_personal_data(df).collect()}
    assert masked == {
        1: ('see [address] and token = "[account]"; tokens: many, IBAN: [account]', "x"),
        2: (None, "y"),
        3: ("plain", "z"),
    }
