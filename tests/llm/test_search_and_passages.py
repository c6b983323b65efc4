"""Ranked search, benchmark passages and the conversation trie against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from callsift.llm import benchmark_passages, conversation_trie, queries, ranked_search
from callsift.llm.terms import terms

ODD_TEXTS = [None, "", " .,- ", "É é ÀB", "x" * 50_000, "A-b_C d9", "  zero​width"]


def _texts(draw, n, words=12):
    """Made-up texts over few words, so that passages, bags and scores repeat."""
    return [" ".join(f"W{draw.randrange(words)}" for _ in range(draw.randrange(1, 60))) for _ in range(n)]


def test_terms():
    assert [terms(t) for t in ODD_TEXTS[:4]] == [[], [], [], ["É".encode(), "é".encode(), "Àb".encode()]]
    assert terms("A-b_C d9 [x]") == [b"a", b"b", b"c", b"d9", b"x"]


@pytest.mark.parametrize("terms_at_once", [60, 10_000])
def test_ranked_search(spark, monkeypatch, terms_at_once):
    monkeypatch.setattr(ranked_search, "ITEM_TERMS", terms_at_once)
    monkeypatch.setattr(ranked_search, "CELLS", 200)  # a few classes at a time
    draw = random.Random(3)
    texts = ODD_TEXTS + _texts(draw, 150)
    texts += [texts[9]] * 40 + ["W1 W2"] * 3
    items = _texts(draw, 8) + [None, "", "never said", "W1 W1 é"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    asked = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in ranked_search.best_documents(docs, asked, k=7).collect()}

    bags = [Counter(terms(t)) for t in texts]
    size = [b.total() for b in bags]
    n_docs, held = sum(map(bool, size)), Counter(t for b in bags for t in b)
    want = {}
    for i, item in enumerate(items):
        scores = []
        for d, bag in enumerate(bags):
            m = 75 + 25 * size[d] * n_docs // sum(size)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m)) for t in terms(item) if bag[t])
            scores += [(-score, d)] if score else []
        want |= {(i, r): (d, -s) for r, (s, d) in enumerate(sorted(scores)[:7], 1)}
    assert got == want


def test_large_scores_stay_exact():
    block = [("q", [b"a"] * 3 + [b"b"])]
    scorer = ranked_search.Scorer(block, {b"a": 1, b"b": 2}, np.array([0, 2**50, 1]), 1)
    assert scorer.weights.dtype == np.int64 and scorer.weights[1, 0] == 3 * 2**50


@pytest.mark.parametrize("terms_at_once", [30, 10_000])
def test_benchmark_passages(spark, monkeypatch, terms_at_once):
    monkeypatch.setattr(benchmark_passages, "ITEM_TERMS", terms_at_once)
    draw = random.Random(5)
    items = [(i, " ".join(f"i{draw.randrange(30)}" for _ in range(n))) for i, n in enumerate([25, 10, 9, 3, 40])]
    items += [(5, None), (6, ""), (7, items[0][1][:60]), (None, "only without a key"), (1, items[1][1])]
    texts = list(ODD_TEXTS)
    for _ in range(60):
        parts = _texts(draw, 2) + [" ".join(draw.choice(items[:5])[1].upper().split()[draw.randrange(3) :][: draw.randrange(2, 20)])]
        texts.append(", ".join(draw.sample(parts, 3)))
    texts += [items[0][1], "X only -- without a KEY", texts[8]]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, Passages string")
    found = benchmark_passages.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"), width=10)
    got = {r.doc_id: r for r in found.collect()}
    clean = {r.doc_id: r.text for r in benchmark_passages.cut_passages(found).collect()}

    windows = defaultdict(set)
    for key, text in items:
        own = terms(text)
        for k in range(max(1, len(own) - 9)) if own else ():
            windows[tuple(own[k : k + 10])].add(key)
    hits = 0
    for i, text in enumerate(texts):
        own, inside, keys = terms(text), set(), set()
        for window, owners in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    inside |= set(range(k, k + len(window)))
                    keys |= owners
        assert got[i].n_words == len(own)
        assert {k for run in got[i].passages for k in range(run.start, run.end)} == inside
        assert got[i].item_ids == sorted(keys - {None})
        assert terms(clean[i]) == [t for k, t in enumerate(own) if k not in inside]
        assert inside or clean[i] == text
        hits += bool(inside)
    assert 10 < hits < len(texts)


def test_passages_without_items_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.passages, r.item_ids) for r in benchmark_passages.find_passages(docs, none).collect()] == [(2, [], [])]
    assert benchmark_passages.find_passages(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert ranked_search.best_documents(docs, none).count() == ranked_search.best_documents(docs.limit(0), none).count() == 0


def test_conversation_trie(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "TURNS_AT_ONCE", 4)
    monkeypatch.setattr(conversation_trie, "IDS_AT_ONCE", 8)
    draw = random.Random(8)
    # Made-up chat turns. Few different ones, so that conversations share beginnings of every length.
    said = [("user", "Hi there"), ("assistant", "Hello"), (None, "Hi there"), ("user", None)]
    talks = {c: [draw.choice(said[: 1 + draw.randrange(4)]) for _ in range(draw.choice([0, 1, 2, 3, 5, 9, 33]))] for c in range(-5, 70)}
    talks[80] = talks[81] = said * 20
    rows = [(c, k if k else None, *turn) for c, talk in talks.items() for k, turn in enumerate(talk)] + [(None, 1, "user", "lost")]
    draw.shuffle(rows)
    turns = conversation_trie.number_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    trie = conversation_trie.conversation_trie(turns, spark.createDataFrame([(c,) for c in talks], "conv_id long"))
    got = {(r.conv_id, r.depth): tuple(r[2:]) for r in trie.nodes.collect()}
    ends = {(r.conv_id, r.depth): r.ends_sha256 for r in conversation_trie.ends_digest(trie).collect()}

    members, below, want = defaultdict(list), defaultdict(list), {}
    talks = {c: [(role or "", text or "") for role, text in talk] for c, talk in talks.items()}
    for c, talk in talks.items():
        for k in range(len(talk) + 1):
            members[tuple(talk[:k])].append(c)
    for node in sorted(members, key=len, reverse=True):
        leaves = sum(n for n, _ in below[node]) or 1
        saved = sum(s for _, s in below[node]) + ((len(members[node]) - 1) * len(node[-1][1].split()) if node else 0)
        if node:
            below[node[:-1]].append((leaves, saved))
        want[min(members[node]), len(node)] = (min(members[node[:-1]]) if node else None, len(members[node]), len(below[node]), leaves, saved)
        here = sorted(c for c in members[node] if len(talks[c]) == len(node))
        assert ends.get((min(members[node]), len(node))) == (hashlib.sha256(",".join(map(str, here)).encode()).hexdigest() if here else None)
    assert got == want


def test_turns_without_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    trie = conversation_trie.conversation_trie(conversation_trie.number_turns(empty))
    assert trie.nodes.count() == trie.ends.count() == conversation_trie.ends_digest(trie).count() == 0


def test_search_and_passage_jobs(spark, work_dir):
    spark.createDataFrame([(1, "a b c d e f g h i j k"), (2, None), (3, "k l")], "doc_id long, text string").write.parquet(f"{work_dir}/documents.parquet")
    spark.createDataFrame([(12, "A b c d e f g h i j"), (7, "d e f"), (9, "zz")], "item_id long, text string").write.parquet(f"{work_dir}/benchmark.parquet")
    got = {r.doc_id: tuple(r[1:]) for r in queries.contaminated_documents(spark, work_dir).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got == {1: (11, 10, 2, digest("12,7"), True), 2: (0, 0, 0, digest(""), False), 3: (2, 0, 0, digest(""), False)}
    assert [tuple(r)[:3] for r in queries.ranked_documents(spark, work_dir).orderBy("item_id").collect()] == [(7, 1, 1), (12, 1, 1)]
