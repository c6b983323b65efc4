"""Near duplicates, top-k, archives and quotation threads against brute force on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow.fs as pafs
from pyspark.sql import functions as F

from callsift.llm import exact_top_k, near_duplicate_text, near_duplicate_vectors, quote_threads, warc_archives
from callsift.session import new_work_dir


def _smallest_reachable(keys, linked):
    """Brute force: the smallest key that links reach from each row."""
    least = list(keys)
    changed = True
    while changed:
        changed = False
        for i, j in linked:
            if least[i] != least[j]:
                least[i] = least[j] = min(least[i], least[j])
                changed = True
    return least


def test_near_duplicate_text(spark):
    draw = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "  \n", "one", "One", "one two", "ONE\ttwo"]
    for _ in range(25):  # families whose members drift apart, so some links only exist through others
        base = draw.choices(words, k=draw.randrange(5, 80))
        for _ in range(draw.randrange(1, 14)):
            texts.append(" ".join(base))
            base = [draw.choice(words) if draw.random() < 0.04 else w for w in base]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, KEPT string")

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 2]) for i in range(max(1, len(w) - 1))} if w else set()

    sets = [shingles(t) for t in texts]
    linked = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    want = _smallest_reachable(range(len(texts)), linked)
    got = {r.doc_id: r for r in near_duplicate_text.near_duplicates(docs, width=2).collect()}
    assert [got[i].component_id for i in range(len(texts))] == want
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(got[i].kept == (want[i] == i) for i in range(len(texts)))


def test_near_duplicate_text_in_a_large_group_of_half_similar_texts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicate_text, "BLOCK", 16)
    monkeypatch.setattr(near_duplicate_text, "ROWS_WITH_TEXT", 100)
    draw = random.Random(9)
    base = [f"w{i}" for i in range(60)]
    texts = []
    for i in range(150):  # similarity to each other lies around the threshold, so links are few and scattered
        words = list(base)
        for at in draw.sample(range(60), 3):
            words[at] = f"x{draw.randrange(9)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, "a", i) for i, t in enumerate(texts)], "doc_id long, text string, _row string, registers int")
    sets = [{tuple(t.split()[k : k + 2]) for k in range(59)} for t in texts]
    linked = [(i, j) for i in range(150) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    want = _smallest_reachable(range(150), linked)
    assert 3 < len(set(want)) < 148
    got = {r.doc_id: r for r in near_duplicate_text.near_duplicates(docs, width=2).collect()}
    assert [got[i].component_id for i in range(150)] == want
    assert all(got[i]._row == "a" and got[i].registers == i for i in range(150))


def test_near_duplicate_text_keeps_one_of_repeated_rows(spark):
    docs = spark.createDataFrame([(3, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f")], "doc_id long, text string")
    assert near_duplicate_text.near_duplicates(docs).where("kept").count() == 1
    assert near_duplicate_text.near_duplicates(docs.limit(0)).count() == 0


def test_jaccard_estimate_is_close():
    draw = np.random.default_rng(2)
    both = draw.integers(0, 2**63, 900).astype(np.uint64)
    a, b = both[:800], both[100:]
    got = near_duplicate_text.estimate(near_duplicate_text.sketch(a), near_duplicate_text.sketch(b), 800, 800)
    assert abs(got - 700 / 900) < 0.14


def test_near_duplicate_vectors(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + draw.normal(size=16) * 0.12 * (i % 3)).tolist(), i % 2 if i % 9 else None) for i in range(240)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] + [1.0] * 15, 1), (903, [None] + [1.0] * 15, 1)]
    got = {r.vec_id: r for r in near_duplicate_vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array([r[1] for r in rows[:240]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = [(i, j) for i in range(240) for j in range(i) if rows[i][2] is not None and rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= 0.98]
    want = _smallest_reachable(range(240), linked)
    assert [got[i].component_id for i in range(240)] == want
    assert [got[i].n_links for i in range(240)] == np.bincount(np.array(linked).ravel(), minlength=240).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 904))


def test_near_duplicate_vectors_of_a_large_label_with_copies(spark, monkeypatch):
    monkeypatch.setattr(near_duplicate_vectors, "BLOCK", 32)  # five cuts for the label
    draw = np.random.default_rng(8)
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    base = unit(draw.normal(size=(600, 24)))
    aside = draw.normal(size=(600, 24))
    aside = unit(aside - (aside * base).sum(1, keepdims=True) * base)
    cosine = draw.uniform(0.975, 0.985, size=(600, 1))  # partners lie close to the threshold, on both sides
    values = np.concatenate([base, cosine * base + np.sqrt(1 - cosine**2) * aside, np.repeat(base[:1], 300, 0)])
    rows = [(i, v.tolist(), "a") for i, v in enumerate(values)]
    got = {r.vec_id: r for r in near_duplicate_vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()}
    alike = unit(values) @ unit(values).T >= 0.98
    i, j = np.nonzero(np.tril(alike, -1))
    want = _smallest_reachable(range(1500), list(zip(i.tolist(), j.tolist())))
    assert [got[k].n_links for k in range(1500)] == (alike.sum(1) - 1).tolist()
    assert [got[k].component_id for k in range(1500)] == want


def test_exact_top_k(spark, monkeypatch):
    monkeypatch.setattr(exact_top_k, "VECTORS", 100)  # several blocks
    draw = np.random.default_rng(5)
    values = np.round(draw.normal(size=(350, 8)) * 0.4, 2).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)] + [(1000, None), (1050, [float("inf")] * 8)], "vec_id long, embedding array<float>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in exact_top_k.exact_top_k(table, table.where("vec_id % 50 = 0")).collect()}
    whole = np.floor(values.astype(float) * 256).astype(int)
    want = {}
    for q in range(0, 350, 50):
        scores = sorted((-int(whole[q] @ whole[i]), i) for i in range(350) if i != q)[:5]
        want |= {(q, r + 1): (i, -s) for r, (s, i) in enumerate(scores)}
    assert got == want


def test_exact_top_k_with_ties_and_repeated_vectors(spark, monkeypatch):
    monkeypatch.setattr(exact_top_k, "VECTORS", 60)
    monkeypatch.setattr(exact_top_k, "QUERIES", 4)
    draw = np.random.default_rng(6)
    values = draw.integers(-1, 2, size=(300, 5)) / 4  # few different scores
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<double>")
    for k in (1, 5, 400):
        got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in exact_top_k.exact_top_k(table, table.where("vec_id % 25 = 0"), k=k).collect()}
        whole, want = np.floor(values * 256).astype(int), {}
        for q in range(0, 300, 25):
            scores = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:k]
            want |= {(q, r + 1): (i, -s) for r, (s, i) in enumerate(scores)}
        assert got == want
    assert exact_top_k.exact_top_k(table.limit(0), table).count() == exact_top_k.exact_top_k(table, table.limit(0)).count() == 0


def test_archives_round_trip(spark):
    long = "<p>é</p>" * 40
    rows = [(1, "http://a/1", long), (2, "http://a/2", long), (3, None, None), (4, "http://a/4", "short"), (5, "http://a/5", "short"), (6, "u", "x" * 200_000), (None, "u", long)]
    folder = new_work_dir(spark, "archive-test")
    packages = warc_archives.write_packages(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = {r.page_id: r for r in warc_archives.read_packages(packages).collect()}
    assert len(got) == len(rows)
    assert {i: r.refers_to for i, r in got.items()} == {1: None, 2: 1, 3: None, 4: None, 5: None, 6: None, None: 1}
    for page, _, html in rows:
        assert got[page].length == len((html or "").encode())
        assert got[page].record_type == "revisit" or bytes(got[page].payload).decode() == (html or "")


def test_archives_are_read_by_as_many_tasks_as_their_bytes_need(spark, monkeypatch):
    monkeypatch.setattr(warc_archives, "LEAST_READ", 1 << 12)
    draw = random.Random(3)
    pages = spark.createDataFrame([(i, "u", draw.randbytes(600).hex()) for i in range(400)], "page_id long, url string, html string").coalesce(1)
    packages = warc_archives.write_packages(pages, new_work_dir(spark, "archive-test"))
    records = warc_archives.read_packages(packages)
    cores = spark.sparkContext.defaultParallelism
    assert records.rdd.getNumPartitions() >= 4 * cores
    assert records.select(F.spark_partition_id()).distinct().count() > cores
    assert warc_archives.read_packages(packages.limit(0)).count() == 0


def test_zip64_directory(tmp_path):
    import zipfile
    from callsift.llm.zip_packages import directory, read_range, stored_start
    path = str(tmp_path / "many.zip")
    with zipfile.ZipFile(path, "w") as out:  # more than 65535 members need ZIP64 records
        for i in range(65_600):
            out.writestr(f"m{i}", b"")
        with out.open("last", "w", force_zip64=True) as member:
            member.write(b"content")
    with pafs.LocalFileSystem().open_input_file(path) as file:
        members = directory(file, file.size())
        assert len(members) == 65_601
        assert read_range(file, stored_start(file, members["last"]), 7) == b"content"


def test_quotation_threads(spark):
    # Made-up messages: b answers a, c answers b and quotes a two levels deep, d quotes something unknown.
    rows = [("a", 1, 1, "Hello  there"), ("b", 1, 2, "> hello there\nHi"), ("c", 1, 3, "> Hi\n>> Hello there\nBye"), ("d", 1, 4, "> never said\nWhat?"),
            ("e", 2, 5, "> Hello there\nOther channel"), ("f", 1, 6, None), ("g", 1, 7, "")]
    got = {r.message_id: r for r in quote_threads.link_quotations(spark.createDataFrame(rows, "message_id string, channel int, sent int, text string")).collect()}
    assert {k: (r.conversation, r.reply_to, r.depth) for k, r in got.items()} == {
        "a": ("a", None, 0), "b": ("a", "a", 1), "c": ("a", "b", 2), "d": ("d", None, 0), "e": ("e", None, 0), "f": ("f", None, 0), "g": ("g", None, 0)}
    assert got["c"].text == "Bye"


def test_quotation_threads_keep_the_columns_of_the_input(spark):
    rows = [("a", 1, 1, "Hello", 5, 6, 7, 8), ("b", 1, 2, "> Hello\nHi", 5, 6, 7, 8)]  # made-up messages
    got = quote_threads.link_quotations(spark.createDataFrame(rows, "message_id string, channel int, sent int, text string, found int, up int, steps int, node int"))
    assert {r.message_id: (r.conversation, r.text, r.found, r.up, r.steps, r.node) for r in got.collect()} == {"a": ("a", "Hello", 5, 6, 7, 8), "b": ("a", "Hi", 5, 6, 7, 8)}


def test_quotations_of_parts_and_of_several_messages(spark):
    # Made-up messages. Each reply quotes less or more than one whole message with its own quotation.
    rows = [("a", 1, "Hello there\nThe meeting is at noon. Bring the plans.\n\nBest regards"), ("b", 2, "> Hello there\nHi"), ("c", 3, "> Hi\nNo nested quotation"),
            ("d", 4, "> Bring the plans.\nWhich plans?"), ("e", 5, "Another subject"), ("f", 6, "> Hi\nFirst answer\n> Which plans?\nSecond answer"),
            ("g", 7, "> Never said before\n> Best regards\nWhat?"), ("h", 8, "> The meeting is\n> at noon.  Bring\n> the plans.\n>\n> [...]\nRewrapped"),
            ("i", 9, "> Lost message\n>> Another subject\nStill the same conversation"), ("j", 10, "Hi"), ("k", 11, "> Hi\n>> Hello there\nTo b")]
    got = {r.message_id: r for r in quote_threads.link_quotations(spark.createDataFrame([(k, 1, at, t) for k, at, t in rows], "message_id string, channel int, sent int, text string")).collect()}
    assert {k: (r.conversation, r.reply_to, r.depth) for k, r in got.items()} == {
        "a": ("a", None, 0), "b": ("a", "a", 1), "c": ("a", "b", 2), "d": ("a", "a", 1), "e": ("e", None, 0), "f": ("a", "d", 2), "g": ("g", None, 0),
        "h": ("a", "a", 1), "i": ("e", "e", 1), "j": ("j", None, 0), "k": ("a", "b", 2)}
    assert (got["c"].text, got["d"].text, got["f"].text) == ("No nested quotation", "Which plans?", "First answer\nSecond answer")
    assert got["g"].text == rows[6][2]  # what stands nowhere else stays
    assert got["i"].text == "> Lost message\nStill the same conversation"
