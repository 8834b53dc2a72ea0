"""Approximate nearest neighbours through learned partitions.

The neighbour graph of a sample of vectors is cut into partitions of equal size, such that
neighbours mostly stay together. A small classifier learns to tell a vector's partition and
places every row in one. A query goes to its most probable partitions, as many as a measured
recall asks for, and all their rows are ranked by exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.llm.vectors import cosines, k_means, nearest, sample_matrix, to_matrix, unit, usable


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """The k rows closest to each row, closest first."""
    out = []
    for i in range(0, len(x), 1024):
        near = x[i : i + 1024] @ x.T
        near[np.arange(len(near)), np.arange(i, i + len(near))] = -np.inf
        top = np.argpartition(-near, k - 1, 1)[:, :k]
        out.append(np.take_along_axis(top, np.argsort(-np.take_along_axis(near, top, 1), 1), 1))
    return np.concatenate(out)


def balanced_partition(x: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Partition of each row: rows move to where most of their neighbours are, while there is room."""
    label = nearest(x, k_means(x, parts))
    room = -(-len(x) * 21 // (20 * parts))
    for _ in range(rounds):
        votes = np.zeros((len(x), parts))
        np.add.at(votes, (np.arange(len(x))[:, None], label[graph]), 1.0)
        votes[np.arange(len(x)), label] += 0.5
        wish, free = np.argsort(-votes, 1, kind="stable"), np.full(parts, room)
        ranked = np.sort(votes, 1)
        for i in np.argsort(-(ranked[:, -1] - ranked[:, -2]), kind="stable"):
            label[i] = next(p for p in wish[i] if free[p])
            free[label[i]] -= 1
    return label


class Router:
    """Softmax classifier from unit vectors to partitions."""

    def __init__(self, x: np.ndarray, label: np.ndarray, parts: int, rounds: int = 300, rate: float = 0.05):
        self.weights = np.zeros((x.shape[1] + 1, parts))
        inputs, wanted = np.column_stack([x, np.ones(len(x))]), np.eye(parts)[label]
        mean, spread = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for step in range(1, rounds + 1):
            slope = inputs.T @ (self.chances(x) - wanted) / len(x) + 1e-5 * self.weights
            mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
            self.weights -= rate * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)

    def chances(self, x: np.ndarray) -> np.ndarray:
        """Probability of each partition for each row."""
        z = x @ self.weights[:-1] + self.weights[-1]
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)


def learn_router(x: np.ndarray, parts: int, k: int, recall: float) -> tuple[Router | None, int]:
    """A router for a sample, and the partitions to search so that this share of neighbours is found."""
    if parts < 2 or len(x) <= max(2 * parts, k + 1):
        return None, 1
    graph = neighbour_graph(x, 10 if len(x) > 10 else len(x) - 1)
    router = Router(x, balanced_partition(x, graph, parts), parts)
    chances = router.chances(x)
    home = chances.argmax(1)
    place = np.argsort(np.argsort(-chances, 1), 1)  # of each partition in a row's order
    needed = np.sort(place[np.arange(len(x))[:, None], home[graph[:, :k]]].ravel())
    return router, int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) + 1


def closest_rows(asked: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int, pairs: int = 1 << 17) -> list[np.ndarray]:
    """Query id, row id and cosine of the k rows closest to each query, ties to the smaller id.

    However many rows tie at the k-th place, about `pairs` vector pairs are held at once.
    """
    found, scaled = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))], unit(x) if len(x) else x
    step = int(np.clip((1 << 24) // max(len(ids), 1), 1, 256))
    for i in range(0, len(asked) if len(ids) else 0, step):
        near = unit(q[i : i + step]) @ scaled.T
        near[asked[i : i + step, None] == ids[None]] = -np.inf
        least = np.maximum(np.partition(near, max(len(ids) - k, 0), 1)[:, max(len(ids) - k, 0)], -2) - 1e-12
        close = near >= least[:, None]
        share = np.cumsum(np.count_nonzero(close, 1)) // pairs
        for own in np.split(np.arange(len(close)), np.flatnonzero(np.diff(share)) + 1):
            row, column = np.nonzero(close[own])
            row += i + own[0]
            score = np.concatenate([np.zeros(0), *(cosines(q[row[j : j + pairs]], x[column[j : j + pairs]]) for j in range(0, len(row), pairs))])
            order = np.lexsort((ids[column], -score, row))
            row, column, score = row[order], column[order], score[order]
            top = np.arange(len(row)) - np.searchsorted(row, row) < k
            found.append((asked[row[top]], ids[column[top]], score[top]))
    return [np.concatenate(c) for c in zip(*found, strict=True)]


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 5, parts: int = 16, recall: float = 0.97, sample: int = 8000, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k nearest rows by cosine of each row that `queries` selects, its own row left out.

    The router is learned from about `sample` vectors; every usable row is indexed. `recall` is
    the share of neighbours that the searched partitions hold, as measured on the sample.
    Returns query_id, rank (from 1), vec_id and score, ties to the smaller id. Rows without an id
    or a usable vector (null, zero or with null or non-finite components) take no part; of rows
    that repeat an id the one with the smallest vector counts; shorter vectors end in zeros. Fewer
    than k other rows give fewer results, an empty table none.
    """
    rows = vectors.where(usable(vector) & F.col(key).isNotNull()).withColumn("is_query", F.coalesce(queries, F.lit(False)))
    rows = rows.groupBy(F.col(key).cast("long").alias("id")).agg(F.min(F.struct(F.col(vector).alias("vector"), "is_query")).alias("row")).select("id", "row.*").checkpoint()
    count, asked, dim = rows.agg(F.count("*"), F.coalesce(F.sum(F.col("is_query").cast("int")), F.lit(0)), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    router, probes = learn_router(sample_matrix(rows, count, sample, dim), parts, k, recall)
    # A task meets about this many rows and queries of one partition at most.
    row_blocks, query_blocks = -(-count // (parts * 50_000)) or 1, -(-asked // 10_000) or 1

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            ids, x = batch.column("id").to_numpy(), to_matrix(batch.column("vector"), dim)
            ask = batch.column("is_query").to_numpy(zero_copy_only=False).astype(bool)
            order = np.argsort(-router.chances(unit(x)), 1) if router else np.zeros((len(x), 1), int)
            sent = [(order[:, 0], ids % row_blocks, False, np.ones(len(x), bool))]
            sent += [(order[:, i], ids % query_blocks, True, ask) for i in range(min(probes, order.shape[1]))]
            for part, block, query, chosen in sent:
                groups = part * (1 << 20) + block
                for g in np.unique(groups[chosen]):
                    own = chosen & (groups == g)
                    # Rows meet every block of queries, and queries every block of rows.
                    copies = row_blocks if query else query_blocks
                    blocks = [(i, int(g) % (1 << 20)) if query else (int(g) % (1 << 20), i) for i in range(copies)]
                    yield pa.RecordBatch.from_arrays([pa.array([int(g) >> 20] * copies, pa.int64()), pa.array([b[0] for b in blocks], pa.int64()), pa.array([b[1] for b in blocks], pa.int64()), pa.array([query] * copies), pa.array([ids[own].tobytes()] * copies, pa.binary()), pa.array([x[own].tobytes()] * copies, pa.binary())], names=["part", "rows", "queries", "is_query", "ids", "vectors"])

    def search(table: pa.Table) -> pa.Table:
        read = lambda query, name, kind: np.concatenate([np.zeros(0, kind), *(np.frombuffer(v.as_buffer(), kind) for v, q in zip(table.column(name), table.column("is_query").to_pylist(), strict=True) if q == query)])
        ids, asked = read(False, "ids", np.int64), read(True, "ids", np.int64)
        x, q = read(False, "vectors", np.float64).reshape(-1, dim), read(True, "vectors", np.float64).reshape(-1, dim)
        columns = closest_rows(asked, q, ids, x, k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    sent = rows.mapInArrow(place, "part long, rows long, queries long, is_query boolean, ids binary, vectors binary")
    found = sent.groupBy("part", "rows", "queries").applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
