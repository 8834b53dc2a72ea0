"""Near-duplicate vectors by product quantisation.

A coarse set of centres splits the vectors into inverted lists; what is left of each vector after
its centre is coded per subspace. A vector is compared with the codes of every list whose border
is within half a link's longest difference, by adding table look-ups: where a border parts two
linked vectors, one of them is that near to it. Codes within the allowed distance plus their own error are
ranked by exact cosine, so the codes never lose a link.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.components import connected_components
from payrisk.llm.vectors import cosines, k_means, nearest, sample_matrix, to_matrix, unit, usable


#: Vectors of one list that meet in one task, as members and as visitors.
_BLOCK_ROWS = 50_000


class Quantizer:
    """Coarse centres, and code books for the subspaces of what is left after them."""

    def __init__(self, sample: np.ndarray, lists: int, subspaces: int = 8, codes: int = 256):
        self.centres = k_means(sample, lists)
        squares = (self.centres**2).sum(1)
        self.gaps = np.sqrt(np.maximum(squares[:, None] - 2 * self.centres @ self.centres.T + squares, 1e-12))
        left = sample - self.centres[nearest(sample, self.centres)]
        self.edges = np.linspace(0, sample.shape[1], min(subspaces, sample.shape[1]) + 1).astype(int)
        self.books = [k_means(left[:, a:b], codes) for a, b in zip(self.edges[:-1], self.edges[1:], strict=True)]

    def encode(self, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of each row by subspace, and the distance between the row and its codes."""
        parts = [left[:, a:b] for a, b in zip(self.edges[:-1], self.edges[1:], strict=True)]
        codes = np.stack([nearest(p, book) for p, book in zip(parts, self.books, strict=True)])
        lost = sum(((p - book[c]) ** 2).sum(1) for p, book, c in zip(parts, self.books, codes, strict=True))
        return codes, np.sqrt(lost)

    def distances(self, left: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distance of each row to each coded row, from one table per subspace."""
        total = np.zeros((len(left), codes.shape[1]), np.float32)
        for a, b, book, own in zip(self.edges[:-1], self.edges[1:], self.books, codes, strict=True):
            part = left[:, a:b]
            table = (part**2).sum(1)[:, None] - 2 * part @ book.T + (book**2).sum(1)
            total += table.astype(np.float32).take(own, axis=1)
        return np.sqrt(np.maximum(total, 0))

    def reached(self, x: np.ndarray, reach: float) -> np.ndarray:
        """Lists whose border is within `reach` of each row, its own list included."""
        away = ((x**2).sum(1)[:, None] - 2 * x @ self.centres.T) + (self.centres**2).sum(1)
        return (away - away.min(1, keepdims=True)) / (2 * self.gaps[away.argmin(1)]) <= reach

    def visitors(self, sample: np.ndarray, reach: float) -> np.ndarray:
        """Share of all rows that each list is visited by, estimated from a sample."""
        return sum(self.reached(sample[i : i + 2048], reach).sum(0) for i in range(0, len(sample), 2048)) / len(sample)


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels (each the smallest member of its group) after joining the groups of a[i] and b[i]."""
    while (apart := labels[a] != labels[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b]))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def similar_vectors(vectors: DataFrame, least: float = 0.95, sample: int = 20_000, key: str = "vec_id", vector: str = "embedding", block_rows: int = _BLOCK_ROWS) -> DataFrame:
    """Links of cosine `least` or more between all vectors, and the groups that they form.

    The quantizer is learned from about `sample` vectors; every row is coded. Every pair of
    cosine `least` or more is linked, and no other. A list with more than about
    `block_rows` visitors is cut into blocks, and each pair of blocks meets in a task of its own.

    Returns one row per input row: the key, n_links (other rows linked directly), component_id (the
    smallest id reachable) and kept (it is its own component_id). Rows with the same vector are
    linked. Vectors that are null, zero or have null or non-finite components link with nothing;
    shorter vectors end in zeros; a null id names no group unless alone; an empty table gives no rows.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    distinct = rows.where(usable("vector")).groupBy("vector").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    distinct = distinct.withColumn("node", F.xxhash64("vector")).checkpoint()
    count, dim = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    chosen = sample_matrix(distinct, count, sample, dim)
    quantizer = Quantizer(chosen, int(np.clip(np.sqrt(count) / 2, 1, 2048))) if len(chosen) else None
    radius = float(np.sqrt(2 - 2 * least))
    reach = radius / 2 + 1e-6  # rounding must not hide a link from both ends
    blocks = np.ceil(quantizer.visitors(chosen, reach) * count / block_rows).clip(1).astype(int) if quantizer else None

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, copies = batch.column("node").to_numpy(), batch.column("copies").to_numpy()
            x = to_matrix(batch.column("vector"), dim)
            for i in range(0, len(x), 2048):
                part, scaled = slice(i, i + 2048), unit(x[i : i + 2048])
                own, reached = nearest(scaled, quantizer.centres), quantizer.reached(scaled, reach)
                reached[np.arange(len(own)), own] = True
                visits, homes = np.packbits(reached, axis=1), own.astype(np.int64)
                out = []
                for number in np.flatnonzero(reached.any(0)):
                    n = int(blocks[number])
                    for member, inside in ((True, own == number), (False, reached[:, number])):
                        for block in range(n):
                            here = inside & (nodes[part] % n == block)
                            if here.any():
                                packed = nodes[part][here].tobytes(), copies[part][here].tobytes(), x[part][here].tobytes(), (visits if member else homes)[here].tobytes()
                                # A block of members meets every block of visitors, and the other way round.
                                out += [(int(number), i * n + block if member else block * n + i, member, *packed) for i in range(n)]
                kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.binary(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)], names=["list", "block", "member", "nodes", "copies", "vectors", "lists"])

    def link(table: pa.Table) -> pa.Table:
        flags = table.column("member").to_pylist()
        read = lambda member, name, kind: np.concatenate([np.zeros(0, kind), *(np.frombuffer(v.as_buffer(), kind) for v, m in zip(table.column(name), flags, strict=True) if m == member)])
        nodes, visitors = read(True, "nodes", np.int64), read(False, "nodes", np.int64)
        copies, visiting = read(True, "copies", np.int64), read(False, "copies", np.int64)
        # The lists that each member visits, as bits, and each visitor's own list.
        visits, homes = read(True, "lists", np.uint8).reshape(len(nodes), -1) if len(nodes) else None, read(False, "lists", np.int64)
        x, q = read(True, "vectors", np.float64).reshape(-1, dim), read(False, "vectors", np.float64).reshape(-1, dim)
        every, place = np.unique(np.append(nodes, visitors), return_inverse=True)
        labels, links = np.arange(len(every)), np.zeros(len(every), np.int64)
        if len(nodes) and len(visitors):
            centre = quantizer.centres[table.column("list")[0].as_py()]
            codes, lost = quantizer.encode(unit(x) - centre)
            left = unit(q) - centre
            for i in range(0, len(q), 256):
                row, column = np.nonzero(quantizer.distances(left[i : i + 256], codes) <= radius + lost + 1e-3)
                other = visitors[i + row] != nodes[column]
                row, column = i + row[other], column[other]
                for j in range(0, len(row), 1 << 17):
                    a, b = row[j : j + (1 << 17)], column[j : j + (1 << 17)]
                    close = cosines(q[a], x[b]) >= least
                    a, b = a[close], b[close]
                    links += np.bincount(place[len(nodes) + a], copies[b], len(every)).astype(np.int64)
                    # A member that visits the visitor's list counts the link there.
                    away = (visits[b, homes[a] // 8] >> (7 - homes[a] % 8) & 1) == 0
                    links += np.bincount(place[b[away]], visiting[a[away]], len(every)).astype(np.int64)
                    labels = join_labels(labels, place[len(nodes) + a], place[b])
        joined = np.flatnonzero(labels != np.arange(len(every)))
        some = np.flatnonzero(links)
        return pa.table({"a": np.append(every[some], every[joined]), "b": np.append(every[some], every[labels[joined]]), "links": np.append(links[some], np.zeros(len(joined), np.int64))})

    found = distinct.select("node", "copies", "vector").mapInArrow(send, "list long, block long, member boolean, nodes binary, copies binary, vectors binary, lists binary")
    found = found.groupBy("list", "block").applyInArrow(link, "a long, b long, links long").checkpoint()
    groups = connected_components(found.select("a", "b"))
    counted = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    named = distinct.join(counted, "node", "left").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "component_id")
    marked = rows.select("id", F.when(usable("vector"), F.xxhash64("vector")).alias("node")).join(named, "node", "left")
    component = F.coalesce("component_id", "id")
    return marked.select(F.col("id").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))
