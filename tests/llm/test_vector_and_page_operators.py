"""Vector searches against brute force, and archives against the pages written to them."""

import base64
import hashlib
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrisk.llm.archives import read_archives, write_archives
from payrisk.llm.neighbours import closest_rows, nearest_neighbours
from payrisk.llm.similar_vectors import similar_vectors


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 16))
    x[100:140] = x[100] + 0.1 * rng.normal(size=(40, 16))  # near copies
    x[200:203] = x[200]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None, *[1.0] * 15]), (904, [float("inf")] * 16)]
    return x, spark.createDataFrame([(i, v.tolist(), 3) for i, v in enumerate(x)] + [(i, v, 3) for i, v in odd], "vec_id long, embedding array<double>, node int")


def _cosines(x):
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    return x @ x.T


@pytest.mark.parametrize("block_rows", [50_000, 20])
def test_links_equal_brute_force(vectors, block_rows):
    x, table = vectors
    close = _cosines(x) >= 0.95
    group = np.arange(len(x))
    for _ in range(10):
        group = np.where(close, group[None], len(x)).min(1)
    found = {r.vec_id: r for r in similar_vectors(table, block_rows=block_rows).collect()}
    assert len(found) == 605
    for i in range(len(x)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (close[i].sum() - 1, group[i], group[i] == i)
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 905))
    assert similar_vectors(table.limit(0)).count() == 0


def test_links_are_whole_where_vectors_lie_in_few_directions(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 6)) @ rng.normal(size=(6, 256))
    close = _cosines(x) >= 0.95
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in similar_vectors(table).collect()}
    assert [found[i] for i in range(len(x))] == (close.sum(1) - 1).tolist()


def test_neighbours_reach_the_recall_asked_for(vectors):
    x, table = vectors
    cosine = _cosines(x)
    np.fill_diagonal(cosine, -2)
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 10 == 0, sample=400).collect():
        found.setdefault(r.query_id, []).append(r)
    hits = 0
    for i in range(0, 600, 10):
        own = sorted(found[i], key=lambda r: r.rank)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        assert all(r.score == pytest.approx(cosine[i, r.vec_id]) for r in own)
        hits += len({r.vec_id for r in own} & set(np.argsort(-cosine[i])[:5].tolist()))
    assert len(found) == 60 and hits >= 0.9 * 300
    assert [r.vec_id for r in sorted(found[200], key=lambda r: r.rank)][:2] == [201, 202]
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_many_equal_vectors_are_ranked_in_little_memory():
    ids, x = np.arange(8000)[::-1].copy(), np.ones((8000, 32))
    tracemalloc.start()
    asked, found, score = closest_rows(ids[-256:], x[-256:], ids, x, 3, pairs=1 << 14)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6  # all tied pairs at once would take over 500 MB for each matrix
    for i in range(256):
        assert found[asked == i].tolist() == [j for j in range(4) if j != i][:3]
    assert score == pytest.approx(1)


def test_archives_return_every_page(spark, tmp_path):
    pages = [(i, f"http://made.up/{i}\r\nX: y", f"<p>{i % 7 if i < 30 else i}</p>" * (i + 1 if i >= 30 else 1), 1) for i in range(80)]
    pages += [(100, None, None, 1), (101, "http://made.up/ü", "", 1), (None, "http://made.up/none", "<p>3</p>", 1)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, digest int")
    runs = [write_archives(table.repartition(n), f"file://{tmp_path}/{n}", file_bytes=2000, shard_bytes=20_000) for n in (2, 5)]
    assert runs[0] == runs[1] and len(runs[0]) > 2
    names = [e["file"] for e in runs[0]]
    assert all((tmp_path / "2" / n).read_bytes() == (tmp_path / "5" / n).read_bytes() for n in names)
    largest = {}
    for page, _, html, _ in pages:
        largest[html or ""] = max(largest.get(html or "", -1), -1 if page is None else page)
    found = {r.page_id: r for r in read_archives(spark, f"file://{tmp_path}/2").collect()}
    assert len(found) == len(pages)
    for page, _, html, _ in pages:
        data, r = (html or "").encode(), found[page]
        assert r.payload_bytes == len(data) and r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        first = largest[html or ""] == page
        assert (r.record_type, r.refers_to) == (("response", None) if first else ("revisit", largest[html or ""]))
        assert not first or bytes(r.payload) == data
    assert write_archives(table.limit(0), f"file://{tmp_path}/none") == []
