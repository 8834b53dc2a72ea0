"""Stages of the corpus pipeline on small made-up documents."""

import random

import corpus_pipeline
from payrisk.llm.substrings import remove_repeats


def _text(seed):
    """Made-up words, so that the tests need no real text."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ka", "to", "mi", "re", "su"], k=3)) for _ in range(80))


def test_each_group_of_near_duplicates_keeps_one_document(spark):
    rows = [(None, _text(i)) for i in range(20)]  # different texts without an id
    rows += [(7, _text(100)), (7, _text(101))]  # different texts under one id
    rows += [(None, _text(200)), (9, _text(200)), (8, _text(200)), (8, _text(200))]  # one group, with a repeated row
    rows += [(None, _text(300))] * 3
    docs = spark.createDataFrame([(i, t, "xx") for i, t in rows], "doc_id long, text string, lang string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    wanted = [*rows[:22], (8, _text(200)), (None, _text(300))]
    order = lambda pairs: sorted(pairs, key=lambda r: r[1])
    assert order((r.doc_id, r.text) for r in kept.collect()) == order(wanted)


def test_texts_stay_when_no_document_has_a_label(spark):
    texts = [_text(1), "Ж", "12 !?", "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_languages(spark, docs, "").collect()} == {0, 1}


def test_stages_keep_columns_whose_names_operators_use(spark):
    texts = [_text(1), "head " + _text(1), _text(2), "", None, " " * 1_000_000 + "x"]
    rows = [(i, t, "xx", 0.5, "b", i, "k") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, bucket string, length long, row_key string")
    found = corpus_pipeline.keep_languages(spark, docs, "")
    assert found.columns == docs.columns and {(r.doc_id, r.score) for r in found.collect()} == {(0, 0.5), (1, 0.5), (2, 0.5), (5, 0.5)}
    cut = remove_repeats(docs).select(*docs.columns, "n_removed").collect()
    assert {(r.doc_id, r.bucket, r.length, r.row_key, r.n_removed) for r in cut} == {(i, "b", i, "k", 80 * (i == 1)) for i in range(6)}
    assert {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()} == dict(enumerate(texts)) | {1: "head"}
    pieces = corpus_pipeline.pack(spark, docs, "").collect()
    sizes = {r.doc_id: r.doc_tokens for r in pieces}
    assert sizes[3] == sizes[4] == 1 and sizes[5] > 1000
    assert all(sum(r.length for r in pieces if r.doc_id == i) == sizes[i] for i in range(6))


def test_whole_pipeline_packs_what_every_stage_kept(spark, tmp_path):
    rows = [(i, _text(i % 9), "xx", "s", 0) for i in range(12)] + [(20, "12 34", "xx", "s", 0), (21, None, "xx", "s", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == set(range(9))
