"""SimHash near-duplicates, found through vantage-point trees.

Two fingerprints of 64 bits that differ in at most `distance` bits differ in at most
`distance // blocks` bits of one of `blocks` bit blocks. For each block a vantage-point tree
splits all fingerprints by the Hamming distance of that block to vantage points; the leaves are
shards. A fingerprint also visits the leaves beyond a boundary that its radius reaches, so each
linked pair meets in some shard. With more blocks than allowed bits the radius is 0 and none
is sent twice. Inside a shard, pairs are compared exactly, pruned by the triangle inequality.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.components import connected_components

#: A tree node: block mask, vantage point, median distance and the two children, or a leaf number.
Node = tuple | int


def fingerprint(text: str | None, shingle: int) -> int:
    """64 bits: each is set if it is set in over half of the text's word shingles' XXH64."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.append(0, ends)[: len(words) - size + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts.tolist(), (ends[size - 1 :] - 1).tolist(), strict=True)], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """`doc_id` and `fingerprint` (long, the 64 bits) of every row."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {kind}, fingerprint long")


def plant_tree(sample: np.ndarray, mask: np.uint64, leaf_share: float, rng: np.random.Generator, numbers: Iterator[int]) -> Node:
    """Split a sample at median distances to vantage points until a leaf holds its share."""
    if len(sample) > max(2, leaf_share):
        for vantage in rng.permutation(np.unique(sample & mask))[:8]:
            away = np.bitwise_count((sample ^ vantage) & mask)
            median = int(np.sort(away)[(len(away) - 1) // 2])
            if (away > median).any():
                near, far = sample[away <= median], sample[away > median]
                return mask, vantage, median, plant_tree(near, mask, leaf_share, rng, numbers), plant_tree(far, mask, leaf_share, rng, numbers)
    return next(numbers)


def route(points: np.ndarray, tree: Node, radius: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Leaf number, the points that meet there, and whether each is at home in it."""
    todo = [(tree, np.arange(len(points)), np.ones(len(points), bool))]
    while todo:
        node, at, home = todo.pop()
        if not len(at):
            continue
        if isinstance(node, int):
            yield node, at, home
            continue
        mask, vantage, median, near, far = node
        away = np.bitwise_count((points[at] ^ vantage) & mask).astype(np.int64)
        for child, inside, reached in ((near, away <= median, away - radius <= median), (far, away > median, away + radius > median)):
            todo.append((child, at[reached], (home & inside)[reached]))


def shard_links(points: np.ndarray, distance: int, rows: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all points within `distance` bits of each other: at most one per point.

    Points are sorted by their distance to a vantage point; only those whose distances to it
    differ by at most `distance` can be linked. Each group is then walked from its first point.
    """
    away = np.bitwise_count(points ^ points[0]).astype(np.int64)
    order = np.argsort(away, kind="stable")
    points, away = points[order], away[order]
    linked = np.zeros(len(points), bool)
    for i in range(0, len(points), rows):
        block = slice(i, i + rows)
        low = np.searchsorted(away, away[i] - distance)
        high = np.searchsorted(away, away[block][-1] + distance, "right")
        close = np.bitwise_count(points[block, None] ^ points[None, low:high]) <= distance
        linked[block] = close.sum(1) > 1
    left, a, b = points[linked], [], []
    while len(left):
        front, left = left[:1], left[1:]
        root = front
        while len(front) and len(left):
            near = np.zeros(len(left), bool)
            for i in range(0, len(front), rows):
                near[~near] = (np.bitwise_count(front[i : i + rows, None] ^ left[None, ~near]) <= distance).any(0)
            front, left = left[near], left[~near]
            a.append(front)
            b.append(np.repeat(root, len(front)))
    return (np.concatenate(a), np.concatenate(b)) if a else (points[:0], points[:0])


def fingerprint_links(distinct: DataFrame, distance: int, blocks: int | None = None, leaf: int = 4096, sample: int = 50_000) -> DataFrame:
    """Links `a`, `b` that connect all fingerprints (`fingerprint`, distinct) within `distance` bits.

    `sample` bounds the fingerprints that shape the trees; it moves shard borders, never results.
    """
    blocks = blocks or distance + 1
    total = distinct.count()
    share = min(1.0, sample / max(total, 1))
    seen = distinct.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20)) + 1)).limit(2 * sample)
    shape = np.sort(np.array([r[0] for r in seen.collect()], np.int64).view(np.uint64))
    edges = np.linspace(0, 64, blocks + 1).astype(int)
    masks = [np.uint64(((1 << int(b - a)) - 1) << int(a)) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    rng, numbers = np.random.default_rng(7), iter(range(1 << 40))
    trees = [plant_tree(shape, m, leaf * share, rng, numbers) for m in masks]

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy().view(np.uint64)
            for tree in trees:
                for number, at, _ in route(points, tree, distance // blocks):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), number, np.int64)), pa.array(points[at].view(np.int64))], names=["shard", "fingerprint"])

    def meet(table: pa.Table) -> pa.Table:
        a, b = shard_links(table.column("fingerprint").to_numpy().view(np.uint64), distance)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return distinct.select("fingerprint").mapInArrow(send, "shard long, fingerprint long").groupBy("shard").applyInArrow(meet, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Fingerprint and group of every document (`doc_id`, `text`).

    Lower-cases A-Z, takes white-space words and their shingles; a shorter text is one shingle,
    and a text without words (null and empty ones too) has fingerprint zero, linked like any
    other. Returns one row per input row: doc_id, `fingerprint` (16 hex digits) and
    `component_id`, the smallest doc_id reachable over links of at most `distance` bits.
    Repeated rows get the same group; a null doc_id never names one unless all are null; other
    columns are ignored; an empty table gives no rows.
    """
    marked = fingerprints(docs, shingle).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(fingerprint_links(distinct, distance))
    named = distinct.join(groups, distinct.fingerprint == groups.node, "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.select("fingerprint", "component").join(smallest, "component")
    return marked.join(named, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
