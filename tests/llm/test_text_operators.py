"""Text operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from payrisk.llm.bpe import encode_texts
from payrisk.llm.jobs import vocabulary_path
from payrisk.llm.languages import identify_languages, learn_languages
from payrisk.llm.licenses import TEMPLATES, scan_licenses
from payrisk.llm.mixing import ByteTree, follower_counts, learn_mixer, score_texts
from payrisk.llm.packing import cutting_patterns, pack_documents
from payrisk.llm.simhash import near_duplicates
from payrisk.llm.substrings import remove_repeats
from payrisk.llm.wordcounts import common_words, unigram_scores

SYLLABLES = {"aa": ["ka", "to", "mi", "re", "su"], "bb": ["gro", "wem", "blu", "fip", "dax"]}


def _prose(seed, words, lang="aa"):
    """Made-up words, so that the tests need no real text."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, a shared passage, odd signs, and null, empty and very long texts; all made up."""
    passage, base = _prose(99, 60), _prose(1, 200)
    texts = [base, base, base + " end", None, "", " \n\t ", "x", "Äpfel und Öl 12,5 <|endoftext|> 'tis", "a" * 5000, "!!! ???", _prose(2, 30) + "\n" + passage, passage + " " + _prose(3, 25), passage + " " + passage, _prose(4, 20_000)]
    texts += [_prose(10 + i, 40 + i, "aa" if i % 2 else "bb") for i in range(40)]
    ids = list(range(len(texts)))
    return [(i, t, "other", 7) for i, t in zip(ids, texts, strict=True)] + [(0, base, "other", 7)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # `row_key`, `score` and `n_words` clash with names that the operators use.
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n_words int").repartition(3)


def _words(text):
    return (text or "").encode().split()


@pytest.mark.parametrize("copies", [0, 60])
def test_repeats_equal_brute_force(spark, docs, rows, copies):
    # With many copies and small groups, even whole runs are too common for one group.
    more = [(1000 + i, rows[0][1] + f" {i}", "other", 7) for i in range(copies)]
    rows = rows + more
    docs, groups = (docs.union(spark.createDataFrame(more, docs.schema)), {"group_bytes": 500}) if copies else (docs, {})
    first = {}
    for doc, text, *_ in rows:
        words = _words(text)
        for i in range(len(words) - 19):
            key = tuple(words[i : i + 20])
            first[key] = min(first.get(key, (doc, i)), (doc, i))
    found = {r.doc_id: r for r in remove_repeats(docs, **groups).collect()}
    for doc, text, *_ in rows:
        words = _words(text)
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            if first[tuple(words[i : i + 20])] < (doc, i):
                gone[i : i + 20] = [True] * 20
        assert found[doc].n_removed == sum(gone) and found[doc].n_words == len(words)
        assert _words(found[doc].text) == [w for w, g in zip(words, gone, strict=True) if not g]
    assert found[3].text is None and found[0].score == "other"


def test_fingerprints_and_groups_equal_brute_force(docs, rows):
    def mark(text):
        words = (text or "").encode().lower().split()
        size = min(4, len(words))
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = {doc: mark(text) for doc, text, *_ in rows}
    group = {doc: doc for doc in marks}
    for _ in marks:
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[a]] == group[a] for a in group):
            break
    for r in near_duplicates(docs).collect():
        assert int(r.fingerprint, 16) == marks[r.doc_id] and r.component_id == group[r.doc_id]


def test_tokens_equal_the_tokenizers_library(docs, rows):
    library = Tokenizer.from_file(vocabulary_path())
    texts = {doc: text or "" for doc, text, *_ in rows}
    for r in encode_texts(docs, vocabulary_path()).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False) == texts[r.doc_id]


def test_packing_holds_each_token_once(docs, rows):
    library = Tokenizer.from_file(vocabulary_path())
    ids = {doc: np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4") for doc, text, *_ in rows}
    pieces = pack_documents(docs, vocabulary_path(), capacity=512).collect()
    held, filled = Counter(), Counter()
    for p in pieces:
        assert zlib.crc32(ids[p.doc_id][p.start : p.start + p.length]) == p.ids_crc32 and p.doc_tokens == len(ids[p.doc_id])
        held.update((p.doc_id, i) for i in range(p.start, p.start + p.length))
        filled[p.sequence_id] += p.length
    copies = Counter(doc for doc, *_ in rows)
    assert held == {(doc, i): copies[doc] for doc in ids for i in range(len(ids[doc]))}
    assert all(n == 512 or n.bit_count() == 1 for n in filled.values())
    for number, total in filled.items():
        at = 0
        for p in sorted((p for p in pieces if p.sequence_id == number), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at == total


def test_cutting_patterns_use_every_piece():
    sizes, counts = np.array([3, 5, 7, 11]), np.array([40, 31, 22, 9])
    used = cutting_patterns(sizes, counts, 16)
    assert (sum(n * p for n, p in used) == counts).all() and all(p @ sizes <= 16 for _, p in used)
    assert sum(n for n, _ in used) <= math.ceil(sizes @ counts / 16) + 2


def test_languages_are_told_apart_on_held_out_texts(spark):
    train = spark.createDataFrame([(_prose(i, 60, lang), lang) for i in range(60) for lang in SYLLABLES], "text string, lang string")
    held = [(i, _prose(1000 + i, 12, lang), lang) for i in range(60) for lang in SYLLABLES]
    held += [(-1, None, "und"), (-2, "", "und"), (-3, "12 !?", "und")]
    found = identify_languages(spark.createDataFrame(held, "doc_id long, text string, lang string"), learn_languages(train)).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= len(held) - 1
    assert all(r.lang_pred == "und" and r.score == 0 for r in found if r.doc_id < 0)
    unknown = identify_languages(spark.createDataFrame(held, "doc_id long, text string, lang string"), learn_languages(train.limit(0)))
    assert {r.lang_pred for r in unknown.collect()} == {"und"}


def test_any_number_of_languages_is_told_apart(spark):
    # Made-up languages: each has a few syllables of its own.
    rng = random.Random(5)
    syllables = {f"l{i:03}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=4)) for _ in range(5)] for i in range(150)}
    prose = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=2)) for _ in range(60))
    train = spark.createDataFrame([(prose(lang), lang) for lang in syllables for _ in range(3)], "text string, lang string")
    held = spark.createDataFrame([(i, prose(lang), lang) for i, lang in enumerate(syllables)], "doc_id long, text string, lang string")
    found = identify_languages(held, learn_languages(train)).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 148


def test_base_scores_equal_brute_force_and_the_model_prefers_its_own_language(spark, rows):
    data = [(i, t, i % 3 != 0) for i, t, *_ in rows]
    counts = Counter()
    for _, text, learn in data:
        if learn:
            counts.update([*(text or "").encode().lower().split(), None])
    total, distinct = sum(counts.values()), len(counts)
    texts = {i: t for i, t, _ in data}
    for r in score_texts(spark.createDataFrame(data, "doc_id long, text string, learn boolean")).collect():
        tokens = [*(texts[r.doc_id] or "").encode().lower().split(), None]
        assert r.train_tokens == total and r.n_tokens == len(tokens) and r.n_known == sum(counts[t] > 0 for t in tokens)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens))
        assert r.score < 0
    # Small groups: many words are too common for one and are counted beforehand.
    keyed = spark.createDataFrame(data, "doc_id long, text string, learn boolean").withColumn("row_key", F.col("doc_id"))
    words, totals = unigram_scores(keyed, group_bytes=5000)
    assert len(common_words(keyed, len(data), 50)[0]) > 0 and tuple(totals.first()) == (total, distinct)
    for r in words.collect():
        tokens = [*(texts[r.row_key] or "").encode().lower().split(), None]
        assert r.n_known == sum(counts[t] > 0 for t in tokens) and r.log_sum == pytest.approx(sum(math.log10(counts[t] + 1) for t in tokens))
    train = [(i, _prose(i, 200), True) for i in range(30)]
    test = [(100, _prose(500, 100), False), (101, _prose(501, 100, "bb"), False)]
    bits = {r.doc_id: r.bits_per_byte for r in score_texts(spark.createDataFrame(train + test, "doc_id long, text string, learn boolean")).collect()}
    assert bits[100] < 2 < bits[101]


def test_text_model_learns_from_every_text(spark):
    texts = [_prose(i, 5) for i in range(1500)] + ["0123456789 " * 3]  # made up; digits stand in one text alone
    model, again = (learn_mixer(spark.createDataFrame([(t,) for t in texts], "text string").repartition(n)) for n in (1, 3))
    whole = ByteTree(follower_counts([t.strip().encode() + b"\n" for t in texts]))
    assert np.array_equal(model.tree.sizes, whole.sizes) and np.array_equal(model.tree.steps, whole.steps)
    assert np.array_equal(model.weights, again.weights) and np.array_equal(model.corrections, again.corrections)


def test_licence_templates_need_all_mandatory_words(spark):
    mit = TEMPLATES["mit"][2].replace("[including the next paragraph]", "").replace("{8}", "the authors of this made up work")
    texts = ["Licensed under CC BY-NC 4.0. All rights\nreserved.", mit.upper(), mit.replace("without restriction", "with restriction"), "GNU General Public License; general public license", None, ""]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    places = lambda i: sorted((m.label, m.start, m.end) for m in found[i].matches)
    assert places(0) == [("cc-by", 2, 4), ("cc-by-nc", 0, 7), ("reserved", 7, 10)]
    assert [m[0] for m in places(1)] == ["mit"] and places(2) == []
    assert places(3) == [("gpl", 1, 4), ("gpl", 4, 7)]
    assert found[4].n_words == found[5].n_words == 0


NOTICES = {
    "gpl-3.0": "redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-2.0": "redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
    "lgpl-2.1": "redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License.",
    "agpl-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE\n  Version 3, 19 November 2007",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance.',
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
}


def _filled(template):
    """A template's text with all optional wording and a made-up name in every gap."""
    return template.replace("[", "").replace("]", "").replace("{8}", "the example holders and contributors")


def test_each_common_notice_gets_its_own_label(spark):
    texts = NOTICES | {name: _filled(TEMPLATES[name][0]) for name in ("bsd-2-clause", "bsd-3-clause")}
    # One mandatory word replaced: no template may accept the text any more.
    changed = {
        name: text.replace("Public", "Private").replace("PUBLIC", "PRIVATE").replace("under the Apache", "under an Apache")
        .replace("Creative", "Created").replace("source and binary", "source or binary") for name, text in texts.items()
    }
    rows = [(name, kind, text) for kind, held in (("kept", texts), ("changed", changed)) for name, text in held.items()]
    found = scan_licenses(spark.createDataFrame(rows, "name string, kind string, text string").selectExpr("struct(name, kind) AS doc_id", "text")).collect()
    assert len(found) == 2 * len(texts)
    for r in found:
        assert {m.label for m in r.matches if not m.phrase} == ({r.doc_id.name} if r.doc_id.kind == "kept" else set())


def test_empty_tables_give_no_rows(docs):
    none = docs.limit(0)
    results = [remove_repeats(none), near_duplicates(none), encode_texts(none, vocabulary_path()), pack_documents(none, vocabulary_path()), scan_licenses(none), score_texts(none.selectExpr("*", "true as learn"))]
    assert all(r.count() == 0 for r in results)
