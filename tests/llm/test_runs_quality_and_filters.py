"""Periodic runs, quality scores and filter interactions on small made-up rows."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrisk.llm.filter_audit import audit_filters
from payrisk.llm.jobs import document_quality, filter_interactions
from payrisk.llm.periodic_runs import find_runs, word_runs
from payrisk.llm.quality import learn_quality, score_quality


def _plain_runs(words, least=6, repeats=4):
    """Every maximal stretch of each period, with the smallest period of equal stretches."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(least, repeats * period):
                found.setdefault((at, end + period), period)
            at = max(end, at + 1)
    return sorted(((a, b, p) for (a, b), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_of_many_small_rows_equal_brute_force():
    rng = random.Random(5)
    rows = []
    for _ in range(600):
        row = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.choice([0, 1, 5, 30, 80]))]
        part = row[: rng.randint(0, 9)]
        rows.append(row + part * rng.randint(0, 8) + part[: rng.randint(0, 9)])
    rows += [[0] * 500, [0, 1] * 300 + [0], [bin(i).count("1") % 2 for i in range(5000)], rows[7] * 3, rows[7] * 3]
    first = np.append(0, np.cumsum([len(r) for r in rows]))
    wanted = [(a + f, b + f, p) for row, f in zip(rows, first.tolist(), strict=False) for a, b, p in _plain_runs(row)]
    assert [tuple(r) for r in word_runs(np.array([w for r in rows for w in r]), first).tolist()] == wanted


def test_runs_and_collapsed_texts(spark):
    texts = ["x  a b a b\na b a b a y", "no no no no no no", "é é é é é é é", "a a a a a", "  one ", "", None, "k " * 30_000]
    rows = [(i % 6, t, "old") for i, t in enumerate(texts)] + [(0, texts[0], "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(2)
    found = [(r.text, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in find_runs(docs).collect()]
    wanted = {
        texts[0]: (11, [(1, 9, 2)], "x a b y"),
        texts[1]: (6, [(0, 6, 1)], "no"),
        texts[2]: (7, [(0, 7, 1)], "é"),
        texts[3]: (5, [], texts[3]),
        texts[4]: (1, [], "one"),
        "": (0, [], ""),
        None: (0, [], ""),
        texts[7]: (30_000, [(0, 30_000, 1)], "k"),
    }
    assert sorted(found, key=str) == sorted(((t, *wanted[t]) for _, t, _ in rows), key=str)
    assert find_runs(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        find_runs(docs, repeats=3)


def _judged(rng, good):
    """Made-up text: plain words when good, shouted or repeated ones when not."""
    words = ["".join(rng.choices(["ka", "to", "mi", "re", "su"], k=rng.randint(1, 4))) for _ in range(rng.randint(5, 80))]
    if good:
        return " ".join(words)
    return " ".join(w.upper() + "!!" for w in words) if rng.random() < 0.5 else " ".join(w for w in words for _ in range(8))


def test_quality_of_texts_left_out_of_learning(spark):
    rng = random.Random(3)
    rows = [(i, _judged(rng, i % 3 > 0), "old") for i in range(900)] + [(900, None, "old"), (901, "", "old"), (902, "w " * 50_000, "old"), (0, "again", "old"), (None, "x", "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)
    labels = docs.where("doc_id < 600").select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("label"))
    labels = labels.unionByName(spark.createDataFrame([(None, 1), (3, None), (5, 7), (900, 1)], labels.schema))
    scored = score_quality(docs, learn_quality(docs, labels, sample=400)).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    held_out = [r for r in scored if r.doc_id is not None and 600 <= r.doc_id < 900]
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in held_out]) > 0.95
    assert len({r.score for r in scored if not r.text}) == 1
    unlabelled = learn_quality(docs, labels.limit(0))
    assert {r.score for r in score_quality(docs, unlabelled).collect()} == {0.5}
    assert score_quality(docs.limit(0), unlabelled).collect() == []


def test_filter_steps_equal_sets_of_ids(spark):
    rng = random.Random(9)
    texts = ["", None, "same", "a b c", "A A A", "b#", "B# B#", "long " * 2000]
    rows = [(i, rng.choice(texts), rng.choice(["x", "y", None]), "old") for i in range(80)] + [(None, "same", "x", "old"), (None, None, "y", "old")]
    rows += [rows[3], (200, "only here", "z", "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, removed string").repartition(3)
    marks = [(i, int(i % 2 > 0), int(i % 5 == 0)) for i in range(70)] + [(None, 1, 1), (7, None, None)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    checks = {"H": F.col("text").contains("#"), "S": F.length("text") < 5, "C": None}
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(docs, checks, labels).collect()}

    fails = defaultdict(set)
    firsts = {}
    for i, text, *_ in rows:
        if i is not None:
            firsts[text or ""] = min(i, firsts.get(text or "", i))
    for n, (i, text, *_) in enumerate(rows):
        fails["H"] |= {n} if text and "#" in text else set()
        fails["S"] |= {n} if text is not None and len(text) < 5 else set()
        fails["C"] |= {n} if i is not None and firsts[text or ""] < i else set()
    good = {n for n, r in enumerate(rows) if r[0] is not None and r[0] < 70 and r[0] % 2}
    toxic = {n for n, r in enumerate(rows) if r[0] is not None and r[0] < 70 and r[0] % 5 == 0}
    wanted, shapley = {}, defaultdict(int)
    for part in {r[2] or "" for r in rows}:
        for order in itertools.permutations("CHS"):
            left = {n for n, r in enumerate(rows) if (r[2] or "") == part}
            every = set(left)
            for step, name in enumerate(order, 1):
                out, failing = left & fails[name], every & fails[name]
                left -= out
                only = failing - set().union(*(fails[o] for o in order if o != name))
                wanted[part, "".join(order), step] = (len(left), len(out), len(failing - out), len(only), len(out & good), len(out & toxic))
                shapley[part, name] += len(out)
    assert found == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in wanted.items()}
    assert audit_filters(docs.limit(0), checks, labels).collect() == []


def test_jobs_on_a_data_folder(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scored = document_quality(spark, folder).collect()
    assert len(scored) == docs.count() and {r.predicted for r in scored} <= {0, 1}
    audit = filter_interactions(spark, folder).collect()
    assert len(audit) == docs.select(F.coalesce("lang", F.lit(""))).distinct().count() * 600
    last = {(r.part, r.kept) for r in audit if r.step == 5}
    assert len(last) == len({r.part for r in audit})
