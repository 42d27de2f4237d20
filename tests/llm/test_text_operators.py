"""The text operators against plain Python on small invented documents.

The documents hold copies, near copies, passages of the benchmark, a text of
one long word, odd white space, and rows that are null, empty or repeated.
Their extra columns bear names that the operators use themselves.
"""

from __future__ import annotations

import collections
import math
import random
import re
import uuid
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from nestlog.llm import (
    decontamination,
    importance,
    language_model,
    mixing,
    near_duplicates,
    neighbours,
    quotations,
    repeated_text,
    text,
    token_files,
    toxicity,
)
from nestlog.llm.graph import components
from nestlog.llm.lineage import durable
from nestlog.llm.queries import byte_bpe

SCHEMA = "doc_id long, text string, source string, words string, key long, band long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def invented():
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeéñ", k=rng.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    texts = [prose(rng.randint(1, 120)) for _ in range(40)]
    shared = prose(60)
    base = prose(100).split()
    for i in range(40):
        changed = list(base)
        for at in rng.sample(range(100), i % 6):
            changed[at] = rng.choice(vocabulary)
        texts.append(" ".join(changed))
    texts += [prose(20) + " " + shared + " " + prose(20) for _ in range(4)]
    texts += [texts[0], texts[0].upper(), None, None, "", " \n\t ", "One two", "x" * 5000, prose(4000)]
    texts += ["a  b \n\n c   d\n e.", "it's 12 o'clock,<|endoftext|>   wow!!\nNext", "ab " * 400]
    return texts


TEXTS = invented()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 4}", "w", i, 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(20)] + [(40, 30), (41, 30)], "u long, v long")
    found = {r.node: r.component for r in components(edges).collect()}
    assert found == {i: 0 for i in range(21)} | {30: 30, 40: 30, 41: 30}


def near_duplicate_groups(texts):
    """The shingle set and the group of each text, by comparing all pairs."""
    sets = {}
    for i, t in enumerate(texts):
        w = WORD.findall(low(t))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in range(len(sets)):
        before = dict(group)
        for a in sets:
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    return sets, group


@pytest.mark.parametrize("round_pivots", [near_duplicates.ROUND_PIVOTS, 5])
def test_a_large_group_of_near_copies(spark, monkeypatch, round_pivots):
    monkeypatch.setattr(near_duplicates, "ROUND_PIVOTS", round_pivots)
    rng = random.Random(8)
    base = [f"w{i}" for i in range(60)]
    texts = []
    for i in range(160):
        changed = list(base)
        for at in rng.sample(range(60), i % 5):
            changed[at] = f"x{rng.randint(0, 500)}"
        # Every tenth text has a copy of its own with one more change.
        texts += [" ".join(changed)] + ([" ".join([*changed, "more"])] if i % 10 == 4 else [])
    _, group = near_duplicate_groups(texts)
    assert len(set(group.values())) > 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {i: r.component_id for i, r in by_id(near_duplicates.near_duplicates(docs)).items()} == group


@pytest.mark.parametrize("small_band", [near_duplicates.SMALL_BAND, 2])
def test_near_duplicates(docs, no_docs, monkeypatch, small_band):
    monkeypatch.setattr(near_duplicates, "SMALL_BAND", small_band)
    sets, group = near_duplicate_groups(TEXTS)
    found = by_id(near_duplicates.near_duplicates(docs))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets
    }
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_the_estimate_drops_practically_no_pair_at_the_threshold():
    n, p = near_duplicates.REGISTERS, near_duplicates.PERCENT / 100
    too_few = range(math.ceil(n * (p - near_duplicates.ESTIMATE_SLACK)))
    assert sum(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in too_few) < 1e-9


def test_benchmark_hits(spark, docs, no_docs):
    items = [("a", " ".join(TEXTS[5].split()[:30])), ("b", "one TWO"), ("b", "one two"), ("c", None), ("d", "12")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    passages = collections.defaultdict(set)
    for item, text in items:
        w = words.findall(low(text))
        n = min(13, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            passages[tuple(w[k : k + n])].add(item)
    found = by_id(decontamination.benchmark_hits(docs, benchmark))
    for i, t in enumerate(TEXTS):
        w, hit, named = words.findall(low(t)), set(), set()
        for p, names in passages.items():
            for k in range(len(w) - len(p) + 1):
                if tuple(w[k : k + len(p)]) == p:
                    hit |= set(range(k, k + len(p)))
                    named |= names
        r = found[i]
        assert (r.n_words, r.n_hit, r.items) == (len(w), len(hit), sorted(named)), i
        assert r.contaminated == (bool(hit) and 20 * len(hit) >= len(w))
    assert decontamination.benchmark_hits(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.benchmark_hits(no_docs, benchmark).count() == 0


def test_codes_give_back_every_token():
    ids = np.random.default_rng(1).choice([0, 7, 255, 256, 65535, 65536, 2**32 - 1], 3000).astype(np.uint32)
    codes = token_files.encode(ids)
    assert (token_files.decode(codes) == ids).all()
    assert [token_files.token(codes, i) for i in range(len(ids))] == ids.tolist()
    assert len(token_files.decode(token_files.encode(ids[:0]))) == 0


def test_token_files(spark, docs, no_docs, scratch_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(byte_bpe())
    path = f"{scratch_dir}/{uuid.uuid4().hex}"
    token_files.write_tokens(docs, path, byte_bpe(), segment_tokens=500)
    found, ahead = by_id(token_files.read_documents(spark, path)), 0
    for i, t in enumerate(TEXTS):
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert tuple(found[i]) == (i, ahead, len(ids), crc), i
        ahead += len(ids)
        if i == 3:
            assert token_files.read_token(spark, path, ahead - 2) == ids[-2]
    token_files.write_tokens(no_docs, path + "-none", byte_bpe())
    assert token_files.read_documents(spark, path + "-none").count() == 0


def test_removed_repeats(docs, no_docs):
    texts = [(t or "").encode() for t in TEXTS]
    times = collections.Counter(b[p : p + 200] for b in texts for p in range(len(b) - 199))
    for most in (repeated_text.MOST_SEGMENTS, 2):
        found = by_id(repeated_text.remove_repeats(docs, most_segments=most))
        for i, b in enumerate(texts):
            gone = np.zeros(len(b), bool)
            for p in range(len(b) - 199):
                if times[b[p : p + 200]] > 1:
                    gone[p : p + 200] = True
            assert bytes(found[i].kept) == bytes(x for x, g in zip(b, gone, strict=True) if not g), i
            assert sum(s.end - s.begin for s in found[i].spans) == gone.sum()
    assert repeated_text.remove_repeats(no_docs).count() == 0


def test_mixture_meets_its_targets(docs, no_docs):
    found = mixing.mixture(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    sources = collections.defaultdict(list)
    for r in found:
        assert r["size"] == len(WORD.findall(TEXTS[r.doc_id] or "")) and r.taken <= 3 * r["size"]
        assert all(0 <= p.position <= 1 for p in r.positions)
        sources[r.source].append(r)
    assert sum(rows[0].target for rows in sources.values()) == pytest.approx(sum(r["size"] for r in found))
    for rows in sources.values():
        assert sum(r.taken for r in rows) == pytest.approx(rows[0].target, abs=1)
    mixed = mixing.mixed(docs).select(F.sum(F.expr(r"regexp_count(text, '\\S+')"))).first()[0]
    assert mixed == pytest.approx(sum(r.taken for r in found), abs=12)
    assert mixing.mixture(no_docs).count() == 0


@pytest.mark.parametrize("order", [2, 3])
def test_language_model_is_a_distribution_and_beats_single_words(spark, docs, no_docs, order):
    learnt = docs.withColumn("learn", F.col("doc_id") % 5 != 0)
    found = by_id(language_model.perplexity(learnt, order=order, block_bytes=3000))
    seen = collections.Counter()
    tokens = {i: [*WORD.findall(low(t)), None] for i, t in enumerate(TEXTS)}
    for i, t in tokens.items():
        seen.update(t if i % 5 else [])
    for i, t in tokens.items():
        base = sum(math.log10((seen[w] + 1) / (seen.total() + len(seen) + 1)) for w in t)
        assert (found[i].n_tokens, found[i].n_known) == (len(t), sum(w in seen for w in t))
        assert found[i].base_score == pytest.approx(base)
    # All texts of one word after the start, and an unknown one, add up to 1.
    probe = [(1000 + n, w, False) for n, w in enumerate([*(w for w in seen if w), "never", ""])]
    both = learnt.select("doc_id", "text", "learn").union(spark.createDataFrame(probe, "doc_id long, text string, learn boolean"))
    ends = spark.createDataFrame([], "doc_id long, text string, learn boolean")
    scores = by_id(language_model.perplexity(both.union(ends), order=order))
    assert all(scores[i].score < 0 for i, _, _ in probe)
    assert sum(r.score for r in found.values()) > sum(r.base_score for r in found.values())
    assert language_model.perplexity(no_docs.withColumn("learn", F.lit(True)), order=order).count() == 0


def test_language_model_sees_four_words_of_context(docs):
    order, learnt = 5, [i for i in range(len(TEXTS)) if i % 5]
    padded = {i: [0] * (order - 1) + WORD.findall(low(t)) + [1] for i, t in enumerate(TEXTS)}
    grams = lambda i, k: [tuple(padded[i][e - k : e]) for e in range(order, len(padded[i]) + 1)]
    counts = {order: collections.Counter(g for i in learnt for g in grams(i, order))}
    for k in range(order - 1, 0, -1):
        counts[k] = collections.Counter(g[1:] for g in counts[k + 1])
    levels = []
    for k in range(1, order + 1):
        less = language_model.discounts([list(counts[k].values()).count(n) for n in (1, 2, 3, 4)])
        total, rest = collections.Counter(), collections.Counter()
        for g, n in counts[k].items():
            total[g[:-1]] += n
            rest[g[:-1]] += less[min(n, 3)]
        levels.append((less, total, rest))
    found = by_id(language_model.perplexity(docs.withColumn("learn", F.col("doc_id") % 5 != 0), block_bytes=3000))
    for i in padded:
        score = 0
        for gram in grams(i, order):
            chance = 1 / (len(counts[1]) + 1)
            for k, (less, total, rest) in enumerate(levels, 1):
                g = gram[-k:]
                if total[g[:-1]]:
                    n = counts[k][g]
                    chance = (max(n - less[min(n, 3)], 0) + rest[g[:-1]] * chance) / total[g[:-1]]
            score += math.log10(chance)
        assert found[i].score == pytest.approx(score), i


def test_toxicity_on_held_out_documents(spark, no_docs):
    rng = random.Random(2)
    # Made-up insults stand for what makes a text toxic.
    rows = [
        (i, " ".join(rng.choices("abcdefghij", k=60) + (["blork"] if i % 3 == 0 else [])), int(i % 3 == 0))
        for i in range(400)
    ]
    docs = spark.createDataFrame([*rows, (900, None, None)], "doc_id long, text string, label int")
    model = toxicity.train(docs.drop("label"), docs.where("doc_id < 300").select("doc_id", "label"))
    scores = by_id(toxicity.score(docs, model))
    right = [(scores[i].score >= 0.3) == bool(y) for i, _, y in rows if i >= 300]
    assert sum(right) >= 0.95 * len(right) and 0 <= scores[900].score <= 1
    assert toxicity.score(no_docs, model).count() == 0
    assert by_id(toxicity.score(docs, model.limit(0)))[0].score == 0.5


def test_importance_selects_what_looks_like_the_target(spark, no_docs):
    rng = random.Random(3)
    good = [(i, " ".join(rng.choices(["the", "of", "river", "stone", "cold", "was"], k=50))) for i in range(200)]
    junk = [(i, "||| buy " * 40) for i in range(200, 230)]
    docs = spark.createDataFrame([*good, *junk, (300, None)], "doc_id long, text string")
    found = by_id(importance.resample(docs, docs.where("doc_id < 80").select("doc_id"), share=201 / 231))
    assert {i for i, r in found.items() if r.selected} == {i for i, _ in good} | {300}
    assert sum(r.selected for r in importance.resample(docs, docs.limit(0), share=0.5).collect()) == 116
    assert importance.resample(no_docs, no_docs, share=0.5).count() == 0


def test_documents_are_sampled_in_proportion_to_their_weights(spark):
    weighed = spark.range(60_000).selectExpr("id AS doc_id", "ln(pow(2.0, id % 3)) AS log_weight")
    drawn = importance.sampled(weighed, 1400).where("selected")
    counts = {r["kind"]: r["count"] for r in drawn.groupBy((F.col("doc_id") % 3).alias("kind")).count().collect()}
    assert sum(counts.values()) == 1400
    assert all(abs(counts[k] - 200 * 2**k) < 60 for k in range(3)), counts


def test_texts_that_share_a_doc_id_are_judged_by_themselves(spark):
    passage = " ".join(f"word{i}" for i in range(20))
    rows = [(1, "a clean text"), (1, passage), (2, passage), (None, passage), (3, None)]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, source string")
    benchmark = spark.createDataFrame([("a", passage)], "item_id string, text string")
    left = decontamination.without_contaminated(docs, benchmark)
    assert sorted(map(str, left.collect())) == sorted(map(str, [docs.collect()[i] for i in (0, 3, 4)]))
    junk = [(i, "||| buy " * 40, "s") for i in range(200, 230)]
    good = [(i, "the river was cold of stone " * 9, "s") for i in range(80)]
    docs = spark.createDataFrame([*good, *junk, (300, good[0][1], "s"), (300, junk[0][1], "s")], docs.schema)
    left = importance.selected(docs, docs.where("doc_id < 80").select("doc_id"), share=81 / 112)
    assert left.count() == 81 and left.where("doc_id = 300").count() == 1


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = [v.tolist() for v in rng.normal(size=(400, 8))]
    vectors[50:80] = [vectors[50]] * 30
    odd = [None, [0.0] * 8, [None] + [1.0] * 7, [math.nan] * 8, [1.0]]
    df = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for r in neighbours.nearest(df, df.where("vec_id % 10 = 0"), k=5).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    x = np.array(vectors)
    hits = 0
    for q in range(0, 400, 10):
        score = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        hits += len(set(found[q]) & set([i for i in np.lexsort((np.arange(400), score)) if i != q][:5]))
    assert found[50] == [51, 52, 53, 54, 55] and len(found) == 40 and hits >= 0.9 * 200
    assert neighbours.nearest(df.limit(0), df).count() == 0


def test_quotes_become_links(spark):
    # An invented exchange in the style of mail programs.
    rows = [
        (1, 0, "user", "Where is it?\nI looked."),
        (1, 1, "assistant", "> where is  it?\n> I looked.\nOn the shelf."),
        (1, 2, "user", "Something else."),
        (1, 3, "user", "> > Where is it?\n> On the shelf.\nFound."),
        (1, 3, "user", "> > Where is it?\n> On the shelf.\nFound."),
        (2, 0, "user", "> On the shelf.\nNot here."),
        (2, 1, None, None),
        (None, 1, "user", "lost"),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {
        (r.conv_id, r.thread): [(m.turn, m.parent, m.text) for m in r.messages]
        for r in quotations.linked_conversations(df).collect()
    }
    assert found == {
        (1, 0): [(0, None, "Where is it?\nI looked."), (1, 0, "On the shelf."), (3, 1, "Found.")],
        (1, 2): [(2, None, "Something else.")],
        (2, 0): [(0, None, "Not here.")],
        (2, 1): [(1, None, "")],
    }
    assert quotations.linked_conversations(df.limit(0)).count() == 0


def test_quotes_link_to_the_latest_turn_that_says_the_passage(spark):
    # An invented exchange whose lines recur.
    rows = [
        (0, "Hi"),
        (2, "Ship it"),
        (5, "Hi\nShip it"),
        (6, "Hi\nShip it\nnow"),
        (7, "Ship it\nHi"),
        (8, "> Hi\n> Ship it\nDone."),
        (9, "> Ship it\n> now\nYes."),
        (150, "> Hi\n> [...]\n> now\nShortened."),
        (350, "> Ship it\n> Hi\nLate."),
        (351, "> never said\nNone."),
    ]
    df = spark.createDataFrame([(1, t, "user", x) for t, x in rows], "conv_id long, turn int, role string, text string")
    parents = {r.turn: r.parent for r in quotations.replies(df).collect()}
    assert parents == {0: None, 2: None, 5: None, 6: None, 7: None, 8: 6, 9: 6, 150: 6, 350: 7, 351: None}


def test_texts_that_share_a_doc_id_or_have_none_are_kept(spark):
    texts = [(1, "a b c d e f"), (1, "g h i j k l"), (1, "g h i j k l"), (2, "m n o"), (None, "p q"), (None, "r s t")]
    df = spark.createDataFrame([(i, t, "web") for i, t in texts], "doc_id long, text string, source string")
    for stage in (near_duplicates.without_near_duplicates, mixing.mixed):
        found = stage(df)
        assert found.columns == df.columns
        assert sorted((r.doc_id or 0, r.text) for r in found.collect()) == sorted({(i or 0, t) for i, t in texts})


def test_stored_rows_are_whole_and_leave_the_session_as_it_was(spark, docs):
    before = spark.conf.getAll
    counted = docs.groupBy("source").count()
    stored = durable(counted)
    assert sorted(stored.collect(), key=str) == sorted(counted.collect(), key=str)
    assert spark.conf.getAll == before


@pytest.mark.parametrize("n", [0, 1, 2, 1000])
def test_grouping_equals_numpys(n):
    # Many values differ only in their lowest bits.
    values = np.random.default_rng(n).choice(np.array([0, 1, 2, 3, 1 << 40, (1 << 64) - 1, (1 << 64) - 2], np.uint64), n)
    for found, expected in zip(text.grouped(values), np.unique(values, return_index=True, return_inverse=True), strict=True):
        assert (found == expected).all()
