"""Language-model scores by logistic mixing of hashed-context bit predictors.

A text is read as bits: each byte is a walk through the tree of a prefix code, one yes-or-no
decision per node. Several predictors count how often each decision went which way after the last
two, three or five bytes, in hashed tables that all learning texts fill. Their log-odds are added
with weights that the depth in the tree selects, and a table of corrections refines the sum.
Codes, counts, and weights with corrections are learned in three passes over all learning texts. Each
pass leaves one table of counts, whose size does not grow with the texts.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.bpe import text_groups
from payrisk.llm.wordcounts import unigram_scores

#: Bytes of context of each predictor.
ORDERS = (2, 3, 5)
#: Slots of a predictor's table are 2 to this power; the tables' size does not grow with the corpus.
TABLE_BITS = 20
_PAD = max(ORDERS)
_GATES = 32  # depths in a tree that have weights of their own
_SCALE = 16  # log-odds are stored as signed bytes
_LEVELS = 32  # of log-odds, half a unit apart, from which weights and corrections are learned
_CHUNK = 1 << 16  # characters whose decisions fit a core's cache
_SLICE = 1 << 18  # cells of a table that are summed together


class ByteTree:
    """Prefix codes of the byte values, one after each last byte: the decisions that lead to a byte.

    `counts[a, b]` is how often b followed a. Frequent followers are a decision or two away.
    """

    def __init__(self, counts: np.ndarray):
        whole = counts.sum(0)
        plain = self._paths(whole)
        paths = [path for row in counts for path in (self._paths(256 * row + whole.clip(0, 1)) if row.any() else plain)]
        self.sizes = np.array([len(p) for p in paths])
        self.starts = np.cumsum(self.sizes) - self.sizes
        #: Tree node, depth and outcome of each decision, in one number.
        self.steps = np.array([(node << 5 | min(depth, _GATES - 1)) << 1 | bit for p in paths for depth, (node, bit) in enumerate(p)], np.uint32)

    @staticmethod
    def _paths(counts: np.ndarray) -> list[list[tuple[int, int]]]:
        heap = [(int(n) + 1, b) for b, n in enumerate(counts)]
        heapq.heapify(heap)
        above, node = {}, 256
        while len(heap) > 1:
            (n, left), (m, right) = heapq.heappop(heap), heapq.heappop(heap)
            above[left], above[right] = (node, 0), (node, 1)
            heapq.heappush(heap, (n + m, node))
            node += 1
        paths = []
        for b in range(256):
            path, at = [], b
            while at in above:
                at, bit = above[at]
                path.append((at - 256, bit))
            paths.append(path[::-1])
        return paths


def _canonical(text: str | None) -> bytes:
    return b" ".join((text or "").encode().lower().split()) + b"\n"


def follower_counts(texts: list[bytes]) -> np.ndarray:
    """How often each byte follows each other one; the first follows a line end."""
    line = np.frombuffer(b"\n" + b"".join(texts), np.uint8).astype(np.int64)
    return np.bincount(line[:-1] << 8 | line[1:], minlength=1 << 16).reshape(256, 256)


def decisions(tree: ByteTree, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
    """Depth and outcome of every decision, its slot in each predictor's table, and the text edges."""
    pad = b"\n" * _PAD
    line = np.frombuffer(pad + pad.join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begin = np.cumsum(sizes + _PAD) - sizes
    scored = np.ones(len(line), bool)
    for i in range(1, _PAD + 1):
        scored[begin - i] = False
    scored = scored[_PAD:]
    symbols = (line[_PAD - 1 : -1].astype(np.uint16) << np.uint16(8) | line[_PAD:])[scored]
    length = tree.sizes.take(symbols, mode="clip")
    last = np.cumsum(length)
    step = np.arange(last[-1])
    step += np.repeat(tree.starts.take(symbols, mode="clip") - (last - length), length)
    steps = tree.steps.take(step, mode="clip")
    salt = (steps >> np.uint32(6)) * np.uint32(0x85EBCA6B)
    context, slots = np.zeros(len(scored), np.uint32), []
    for order in range(1, _PAD + 1):
        context += line[_PAD - order : len(line) - order]
        context += np.uint32(1)
        context *= np.uint32(0x9E3779B1)
        context ^= context >> np.uint32(15)
        if order in ORDERS:
            mixed = np.repeat(context[scored], length)
            mixed += salt
            mixed *= np.uint32(0xC2B2AE3D)
            mixed >>= np.uint32(32 - TABLE_BITS)
            slots.append(mixed)
    return (steps >> np.uint32(1) & np.uint32(_GATES - 1)).astype(np.int64), steps.astype(np.uint8) & np.uint8(1), slots, np.append(0, last[np.cumsum(sizes) - 1])


def _log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.clip(np.log((ones + 0.4) / (zeros + 0.4)), -7.9, 7.9)


class BitMixer:
    """The learned model: tables of log-odds, mixing weights by depth, and corrections."""

    def __init__(self, tree: ByteTree, counts: np.ndarray):
        self.tree = tree
        self.tables = np.rint(_SCALE * _log_odds(counts[:, :, 0], counts[:, :, 1])).astype(np.int8)
        self.weights = np.full((len(ORDERS), _GATES), 1.2 / len(ORDERS) / _SCALE, np.float32)
        self.corrections = np.tile((np.arange(_LEVELS, dtype=np.float32) - _LEVELS // 2) / 2, _GATES)

    def _mixed(self, nodes: np.ndarray, inputs: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        total = np.zeros(len(nodes), np.float32)
        for weight, x in zip(self.weights, inputs, strict=True):
            total += weight.take(nodes, mode="clip") * x
        np.clip(total, -7.7, 7.7, out=total)
        return total, nodes * _LEVELS + (2 * total + (_LEVELS // 2 + 0.5)).astype(np.int64)

    def fit(self, outcomes: np.ndarray, prior: float = 32.0) -> None:
        """Learn weights and corrections from the outcomes of all decisions by depth and levels of the predictors.

        Each depth gets its likeliest weights (logistic regression by Newton's method). The plain
        starting values weigh as much as `prior` decisions.
        """
        cells = np.flatnonzero(outcomes.any(1))
        zeros, ones = outcomes[cells].T.astype(float)
        depth, *levels = np.unravel_index(cells, (_GATES, *[_LEVELS] * len(ORDERS)))
        inputs = (np.stack(levels, 1) - _LEVELS // 2) / 2
        for gate in np.unique(depth):
            own = depth == gate
            x, n, hits = inputs[own], (zeros + ones)[own], ones[own]
            start = self.weights[:, gate].astype(float) * _SCALE
            weights = start.copy()
            for _ in range(30):
                chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
                slope = x.T @ (hits - n * chance) - prior * (weights - start)
                bend = (x * (n * chance * (1 - chance))[:, None]).T @ x + prior * np.eye(len(ORDERS))
                step = np.linalg.solve(bend, slope)
                weights += step / max(1.0, 4 * np.abs(step).max())
                if np.abs(step).max() < 1e-4:
                    break
            self.weights[:, gate] = weights / _SCALE
        _, level = self._mixed(depth, (inputs * _SCALE).T.astype(np.float32))
        hits, misses = (np.bincount(level, n, len(self.corrections)) for n in (ones, zeros))
        before = prior / (1 + np.exp(-self.corrections))
        self.corrections = np.log((hits + before) / (misses + prior - before)).astype(np.float32)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """log10 probability of each text."""
        nodes, bits, slots, edges = decisions(self.tree, texts)
        mixed, level = self._mixed(nodes, (table.take(slot, mode="clip") for table, slot in zip(self.tables, slots, strict=True)))
        mixed = (mixed + self.corrections.take(level, mode="clip")) * np.float32(0.5)
        np.negative(mixed, out=mixed, where=bits == 1)
        lost = np.log1p(np.exp(mixed))
        return -np.add.reduceat(lost, edges[:-1], dtype=np.float64) / np.log(10)


def _counted(learning: DataFrame, size: int, add_group: Callable[[np.ndarray, list[bytes]], None]) -> np.ndarray:
    """The sum of a table of `size` counts to which `add_group` adds all learning texts; one table leaves each core."""
    width = min(size, _SLICE)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.uint32)
        for batch in batches:
            for group in text_groups(batch.column("text").to_pylist(), _CHUNK):
                add_group(total, [_canonical(t) for t in group])
        if total.any():
            for i, part in enumerate(total.reshape(-1, width)):
                yield pa.RecordBatch.from_arrays([pa.array([i], pa.int64()), pa.array([part.tobytes()], pa.binary())], names=["slice", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(width, np.int64)
        for part in table.column("counts"):
            total += np.frombuffer(part.as_buffer(), np.uint32)
        return pa.table({"slice": table.column("slice")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    cores = learning.sparkSession.sparkContext.defaultParallelism
    counted = learning.select("text").coalesce(cores).mapInArrow(run, "slice long, counts binary").groupBy("slice").applyInArrow(add, "slice long, counts binary")
    total = np.zeros((size // width, width), np.int64)
    for i, part in counted.toLocalIterator():
        total[i] = np.frombuffer(part, np.int64)
    return total.reshape(-1)


def learn_mixer(learning: DataFrame) -> BitMixer:
    """The model of all texts (`text`)."""
    one = np.uint32(1)

    def followers(total: np.ndarray, texts: list[bytes]) -> None:
        total += follower_counts(texts).reshape(-1).astype(np.uint32)

    tree = ByteTree(_counted(learning, 1 << 16, followers).reshape(256, 256))

    def outcomes(total: np.ndarray, texts: list[bytes]) -> None:
        _, bits, slots, _ = decisions(tree, texts)
        for table, slot in zip(total.reshape(len(ORDERS), -1), slots, strict=True):
            np.add.at(table, slot << one | bits, one)

    counts = _counted(learning, len(ORDERS) * 2 << TABLE_BITS, outcomes).reshape(len(ORDERS), -1, 2)
    # What a predictor says of a decision without having counted it, by slot and outcome.
    unseen = [_log_odds(np.maximum(counts[:, :, 0] - (bit == 0), 0), np.maximum(counts[:, :, 1] - (bit == 1), 0)) for bit in (0, 1)]
    levels = np.clip(np.rint(2 * np.stack(unseen, 2)) + _LEVELS // 2, 0, _LEVELS - 1).astype(np.uint8).reshape(len(ORDERS), -1)
    shared = learning.sparkSession.sparkContext.broadcast(levels)

    def mixed(total: np.ndarray, texts: list[bytes]) -> None:
        depth, bits, slots, _ = decisions(tree, texts)
        cell = depth.astype(np.uint32)
        for table, slot in zip(shared.value, slots, strict=True):
            cell *= np.uint32(_LEVELS)
            cell += table.take(slot << one | bits, mode="clip")
        np.add.at(total, cell << one | bits, one)

    model = BitMixer(tree, counts)
    model.fit(_counted(learning, 2 * _GATES * _LEVELS ** len(ORDERS), mixed).reshape(-1, 2))
    return model


def score_texts(docs: DataFrame) -> DataFrame:
    """Score all whole texts (`doc_id`, `text`) by a model of those whose `learn` is true.

    A text's tokens are its white-space words with A-Z in lower case, and one end. Returns one row
    per input row: doc_id, learn, n_tokens, n_known (tokens that learning texts hold),
    train_tokens, base_score (log10 probability under add-one word counts), score (log10
    probability of the words, single spaces and end under the mixing model) and bits_per_byte.

    Everything in the model is learned from every learning text.
    Null and empty texts are an end alone; a null `learn` counts as false; repeated rows score
    alike; other columns are ignored; an empty table gives no rows.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.coalesce("learn", F.lit(False)).alias("learn"))
    docs = docs.withColumn("row_key", F.xxhash64("doc_id", "text", "learn"))
    words, totals = unigram_scores(docs)
    tokens, distinct = totals.first()

    model = learn_mixer(docs.where("learn"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for group in text_groups(batch.column("text").to_pylist(), _CHUNK):
                lines = [_canonical(t) for t in group]
                n_tokens = [line.count(b" ") + (len(line) > 1) + 1 for line in lines]
                score = shared.value.score(lines)
                own = batch.slice(at, len(group))
                bits = -score / np.log10(2) / [len(line) for line in lines]
                yield pa.RecordBatch.from_arrays([*(own.column(c) for c in ("doc_id", "learn", "row_key")), pa.array(n_tokens, pa.int64()), pa.array(score), pa.array(bits)], names=["doc_id", "learn", "row_key", "n_tokens", "score", "bits_per_byte"])
                at += len(group)

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.mapInArrow(run, f"doc_id {kind}, learn boolean, row_key long, n_tokens long, score double, bits_per_byte double")
    base = F.col("log_sum") - F.col("n_tokens") * F.lit(float(np.log10(tokens + distinct + 1)))
    return scored.join(words, "row_key").select("doc_id", "learn", "n_tokens", "n_known", F.lit(int(tokens)).cast("long").alias("train_tokens"), base.alias("base_score"), "score", "bits_per_byte")
