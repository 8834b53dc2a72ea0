"""Quality scores of texts from supervised subword embeddings.

Every word, every pair of neighbouring words and every run of three to five bytes of a word (with
its borders) has a learned vector, found by hash; all pairs of equal words share one. A text is the average of its vectors, and a softmax layer turns it into the
probabilities of the two labels. Vectors and layer are learned together by stochastic gradient
descent, one text after the other, on a bounded sample of labelled texts.

Since the layer is linear, each vector's part in the result is worked out once before scoring.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payrisk.llm.textbytes import NOT_SPACE, mix, row_chunks, text_bytes, word_hashes, word_spans

#: Slots of the hash table (as a power of two) and length of the vectors.
_BITS, _WIDTH = 17, 8
_GRAMS = (3, 4, 5)
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class QualityModel:
    """What each slot adds to the log-odds of label 1, and the log-odds without any word."""

    slots: np.ndarray
    bias: float


def _features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slots of all features of each kind, and the number of them before each row (and after all)."""
    rows = len(offsets) - 1
    # A space before each row and after the last one marks the borders of words.
    padded = np.full(len(data) + rows + 1, 0x20, np.uint8)
    edges = offsets + np.arange(rows + 1)
    inside = np.ones(len(padded), bool)
    inside[edges] = False
    padded[inside] = np.where(NOT_SPACE[data], data, 0x20)
    starts, ends, first = word_spans(padded, np.array([0, len(padded)]))
    words = word_hashes(padded, starts, ends)
    yield words >> np.uint64(64 - _BITS), np.searchsorted(starts, edges)
    row = np.searchsorted(edges, starts, "right")
    pair = np.flatnonzero(row[1:] == row[:-1])
    joined = np.where(words[pair] == words[pair + 1], np.uint64(1), mix(words[pair] * _STEP + words[pair + 1]))
    yield joined >> np.uint64(64 - _BITS), np.searchsorted(starts[pair], edges)
    space, wide = padded == 0x20, padded.astype(np.uint64)
    for size in _GRAMS:
        places = len(padded) - size + 1
        if places <= 0:
            continue
        gram, crossed = np.full(places, size, np.uint64), np.zeros(places, bool)
        for i in range(size):
            gram |= wide[i : i + places] << np.uint64(8 * (i + 1))
            if 0 < i < size - 1:
                crossed |= space[i : i + places]
        at = np.flatnonzero(~crossed)
        gram = gram[at] * _STEP
        yield (gram ^ gram >> np.uint64(29)) * _STEP >> np.uint64(64 - _BITS), np.searchsorted(at, edges)


def _fit(table: pa.Table, rounds: int, rate: float, seed: int) -> pa.Table:
    """Learn vectors and layer from the features of a sample; returns each slot's log-odds and the bias."""
    table = table.sort_by("key").combine_chunks()
    label, rng = table.column("label").to_numpy(), np.random.default_rng(seed)
    lists = table.column("slots").chunk(0)
    borders, slots = lists.offsets.to_numpy(), lists.values.to_numpy()
    shares = table.column("shares").chunk(0).values.to_numpy()
    vectors = rng.uniform(-1 / _WIDTH, 1 / _WIDTH, (1 << _BITS, _WIDTH)).astype(np.float32)
    layer, bias = np.zeros((_WIDTH, 2), np.float32), np.zeros(2, np.float32)
    order = np.concatenate([rng.permutation(len(label)) for _ in range(rounds)])
    for i, pace in zip(order, np.linspace(rate, 0, len(order), endpoint=False), strict=True):
        own, share = slots[borders[i] : borders[i + 1]], shares[borders[i] : borders[i + 1]]
        mean = share @ vectors[own]
        out = mean @ layer + bias
        out = np.exp(out - out.max())
        error = out / out.sum()
        error[label[i]] -= 1
        error *= pace
        vectors[own] -= np.outer(share, layer @ error)
        layer -= np.outer(mean, error)
        bias -= error
    odds = vectors @ (layer[:, 1] - layer[:, 0])
    return pa.table({"slots": [odds.astype(np.float32).tobytes()], "bias": [float(bias[1] - bias[0])]})


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = 5000, rounds: int = 5, rate: float = 2.0, seed: int = 42) -> QualityModel:
    """Learn from at most `sample` texts of `docs` (`doc_id`, `text`) that have a label in `labels` (`doc_id`, `label`).

    Labels are 0 or 1; other ones and null count as none, and the largest of several for one id
    holds. Texts are taken by a hash of their ids, and learned from whole, in one task. With no
    labelled text, every score is 0.5.
    """
    chosen = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(sample)
    text = F.col("text").cast("string")
    known = docs.select("doc_id", text.alias("text")).join(F.broadcast(chosen), "doc_id")  # at most `sample` rows
    known = known.select(F.xxhash64("doc_id", "text").alias("key"), "label", "text")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for a, b in row_chunks(offsets):
                found = list(_features(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]))
                slots, shares = [], []
                for row in range(b - a):
                    own, times = np.unique(np.concatenate([s[e[row] : e[row + 1]] for s, e in found]), return_counts=True)
                    slots.append(own.astype(np.int32))
                    shares.append((times / max(1, times.sum())).astype(np.float32))
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([part.column("key"), part.column("label"), pa.array(slots, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))], names=["key", "label", "slots", "shares"])

    counted = known.mapInArrow(count, "key long, label int, slots array<int>, shares array<float>").limit(sample)
    fitted = counted.withColumn("model", F.lit(0)).groupBy("model").applyInArrow(lambda t: _fit(t, rounds, rate, seed), "slots binary, bias double").first()
    if fitted is None:
        return QualityModel(np.zeros(1 << _BITS, np.float32), 0.0)
    return QualityModel(np.frombuffer(fitted["slots"], np.float32), fitted["bias"])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows and columns of `docs` (`text` and any others) with `score`, which replaces a column of this name.

    The score is the probability of label 1 from the whole text, between 0 and 1. Null and empty
    texts get the score of a text without words; equal texts get equal scores; an empty table
    gives no rows.
    """
    docs = docs.drop("score")

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            scores = [np.zeros(0)]
            for a, b in row_chunks(offsets):
                total, count = np.zeros(b - a), np.zeros(b - a, np.int64)
                for slots, edges in _features(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]):
                    total += np.diff(np.append(0, np.cumsum(model.slots[slots], dtype=np.float64))[edges])
                    count += np.diff(edges)
                scores.append(1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + model.bias, -500, 500))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(score, StructType([*docs.schema, *StructType.fromDDL("score double")]))
