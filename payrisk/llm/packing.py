"""Pack token sequences by cutting-stock column generation.

Every document is tokenized once. Stretches of full sequence length stand alone; what is left
of each document is a piece shorter than a sequence. A linear program over the histogram of
piece lengths finds filling patterns, priced by a knapsack dynamic program; the rounded
patterns are dealt to the documents by their rank among pieces of like length. The gaps that
remain are filled by cutting the pieces of the last, emptiest sequences, so nothing is padded.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.llm.bpe import PIECES, BytePairCoder, byte_letters

#: Rows of the running-total tables that one window task reads.
_BLOCK = 4096
#: White space of this many characters is too long for the encoder's pattern search.
_LONG_SPACE = 100_000


@lru_cache(maxsize=2)
def _encoding(text: str) -> tiktoken.Encoding:
    spec, letters = json.loads(text), byte_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("documents", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)


def _ids(encoding: tiktoken.Encoding, spec: str, text: str | None, end_id: int) -> np.ndarray:
    if text and len(text) > _LONG_SPACE and re.search(rf"(?<!\s)\s{{{_LONG_SPACE}}}", text):
        ids = BytePairCoder.parse(spec).encode([text])[0]
    else:
        ids = encoding.encode_to_numpy(text or "", allowed_special="all")
    return np.append(ids, end_id).astype("<u4")


def _best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Counts of each size that fit the capacity and are worth the most (unbounded knapsack)."""
    worth, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.flatnonzero(sizes <= room)
        worth[room] = worth[room - 1]
        if len(fits):
            total = values[fits] + worth[room - sizes[fits]]
            if total.max() > worth[room] + 1e-12:
                worth[room], last[room] = total.max(), fits[total.argmax()]
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= sizes[last[room]]
    return pattern


def cutting_patterns(sizes: np.ndarray, counts: np.ndarray, capacity: int, rounds: int = 5000) -> list[tuple[int, np.ndarray]]:
    """How often to use which pattern, so that together they hold exactly `counts` pieces of each size.

    `rounds` bounds the simplex steps; stopping early costs fullness, never pieces.
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes).astype(float)  # one column for each pattern
    for _ in range(rounds):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        new = _best_pattern(prices, sizes, capacity)
        if prices @ new <= 1 + 1e-9:
            break
        step, level = np.linalg.solve(basis, new.astype(float)), np.linalg.solve(basis, counts.astype(float))
        ratio = np.where(step > 1e-9, np.maximum(level, 0) / np.where(step > 1e-9, step, 1), np.inf)
        basis[:, ratio.argmin()] = new
    level = np.linalg.solve(basis, counts.astype(float))
    left, used = counts.astype(np.int64).copy(), []
    for column in np.argsort(-(basis.T @ sizes), kind="stable"):
        pattern = np.rint(basis[:, column]).astype(np.int64)
        times = int(min(np.floor(level[column] + 1e-6), *(left[pattern > 0] // pattern[pattern > 0])))
        if times > 0:
            used.append((times, pattern))
            left -= times * pattern
    while left.any():  # what rounding left over: the largest that still fit, as often as they last
        pattern, room = np.zeros(len(sizes), np.int64), capacity
        for i in np.argsort(-sizes):
            pattern[i] = min(left[i], room // sizes[i])
            room -= pattern[i] * sizes[i]
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        used.append((times, pattern))
        left -= times * pattern
    return used


def _tokenized(docs: DataFrame, spec: str, capacity: int, end_id: int) -> DataFrame:
    """Per row: token count, CRC-32 of each full stretch, and of what is left after them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(spec)
        for batch in batches:
            sizes, full, tails = [], [], []
            for text in batch.column("text"):
                ids = _ids(encoding, spec, text.as_py(), end_id)
                edge = len(ids) // capacity * capacity
                sizes.append(len(ids))
                full.append([zlib.crc32(ids[i : i + capacity]) for i in range(0, edge, capacity)])
                tails.append(zlib.crc32(ids[edge:]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_key"), pa.array(sizes, pa.int64()), pa.array(full, pa.list_(pa.int64())), pa.array(tails, pa.int64())], names=["doc_id", "row_key", "doc_tokens", "full_crcs", "tail_crc"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, row_key long, doc_tokens long, full_crcs array<long>, tail_crc long")


def _slices(pieces: DataFrame, docs: DataFrame, spec: str, end_id: int) -> DataFrame:
    """Add the CRC-32 of each cut piece, by tokenizing the cut documents again."""
    cuts = pieces.groupBy("row_key").agg(F.collect_set(F.struct("start", "length")).alias("cuts"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(spec)
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                ids = _ids(encoding, spec, row["text"], end_id)
                rows += [(row["row_key"], c["start"], c["length"], zlib.crc32(ids[c["start"] : c["start"] + c["length"]])) for c in row["cuts"]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] if rows else [pa.array([], pa.int64())] * 4, names=["row_key", "start", "length", "ids_crc32"])

    texts = docs.select("row_key", "text").join(cuts, "row_key")
    crcs = texts.mapInArrow(run, "row_key long, start long, length long, ids_crc32 long").dropDuplicates(["row_key", "start", "length"])
    return pieces.join(crcs, ["row_key", "start", "length"])


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 1, unit: int = 16) -> DataFrame:
    """Pack the tokens of all documents (`doc_id`, `text`) into sequences of at most `capacity` tokens.

    Each document is its token ids and then `end_id`. Every sequence is full, except that the
    last fewer than `capacity` tokens stand in sequences whose lengths are powers of two.
    `unit` is the width of the length classes that the linear program works on.

    Returns one row per piece: doc_id, start (the document's ids before it), length, ids_crc32,
    doc_tokens, sequence_id and offset. Null and empty texts are the end id alone; repeated rows
    are packed each for itself; other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    with open(vocabulary, encoding="utf-8") as f:
        spec = f.read()
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text")).withColumn("row_key", F.xxhash64("doc_id", "text"))
    slots = spark.conf.get("spark.sql.shuffle.partitions")
    sized = _tokenized(docs, spec, capacity, end_id).withColumns(
        {"tail": F.col("doc_tokens") % capacity, "block": F.pmod(F.xxhash64("row_key"), F.lit(int(slots)))}
    )
    sized = sized.withColumn("size", F.ceil(F.col("tail") / unit).cast("long")).checkpoint()

    # The driver sees one row for each length class.
    classes = sorted(sized.where("tail > 0").groupBy("size").agg(F.count("*"), F.sum("tail")).collect())
    sizes, counts = (np.array([r[i] for r in classes], np.int64) for i in (0, 1))
    tokens = sum(r[2] for r in classes)
    whole, rest = divmod(tokens, capacity)  # sequences to fill, and tokens beyond them
    places, used, base = [], np.zeros(len(sizes), np.int64), 0
    for times, pattern in cutting_patterns(sizes, counts, capacity // unit):
        for i in np.flatnonzero(pattern):
            places.append((int(sizes[i]), int(used[i]), int(used[i] + times * pattern[i]), int(pattern[i]), base))
        used += times * pattern
        base += times
    places = spark.createDataFrame(places, "size long, first long, last long, each long, base long")

    # Rank within a length class: the rank within (block, class) and the counts of earlier blocks.
    per_block = sized.groupBy("block", "size").agg(F.count("*").alias("n"), F.sum(F.size("full_crcs")).alias("full"))
    before = Window.partitionBy("size").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select("block", "size", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    own = Window.partitionBy("block", "size").orderBy("row_key", "doc_id")
    tails = sized.where("tail > 0").withColumn("rank", F.row_number().over(own) - 1).join(offsets, ["block", "size"])
    tails = tails.withColumn("rank", F.col("rank") + F.col("earlier")).join(F.broadcast(places), "size")
    tails = tails.where("rank >= first and rank < last").withColumn("sequence_id", F.col("base") + F.floor((F.col("rank") - F.col("first")) / F.col("each")))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("tail"), "rank", "size").rowsBetween(Window.unboundedPreceding, -1)
    tails = tails.select("doc_id", "row_key", "doc_tokens", "tail", "tail_crc", "sequence_id", F.coalesce(F.sum("tail").over(inside), F.lit(0)).alias("offset")).checkpoint()

    # Running totals of filled and free tokens over the sequences.
    fill = tails.groupBy("sequence_id").agg(F.sum("tail").alias("fill")).withColumn("span", F.floor(F.col("sequence_id") / _BLOCK))
    fill = fill.withColumn("free", F.when(F.col("sequence_id") < whole, capacity - F.col("fill")).otherwise(0))
    fill = fill.withColumn("loose", F.when(F.col("sequence_id") < whole, 0).otherwise(F.col("fill")))
    spans = fill.groupBy("span").agg(F.sum("free").alias("free"), F.sum("loose").alias("loose"))
    earlier = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("span", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("free", "loose")))
    within = Window.partitionBy("span").orderBy("sequence_id").rowsBetween(Window.unboundedPreceding, -1)
    fill = fill.join(spans, "span").select("sequence_id", "fill", "free", *((F.col(f"{c}_before") + F.coalesce(F.sum(c).over(within), F.lit(0))).alias(f"{c}_at") for c in ("free", "loose")))

    # Free stretches and the pieces of the sequences beyond `whole` lie on one line each: overlaps are the cuts.
    powers = [1 << b for b in reversed(range(capacity.bit_length())) if rest >> b & 1]
    starts = [sum(powers[:i]) for i in range(len(powers))]
    kept = tails.where(F.col("sequence_id") < whole)
    room = spark.createDataFrame([(whole + i, 0, p, s) for i, (p, s) in enumerate(zip(powers, starts, strict=True))], "sequence_id long, offset long, free long, past long")
    free_sum = fill.agg(F.coalesce(F.sum("free"), F.lit(0)).alias("all_free"))
    room = room.crossJoin(F.broadcast(free_sum)).select("sequence_id", "offset", "free", (F.col("past") + F.col("all_free")).alias("free_at"))
    gaps = fill.where("free > 0").select("sequence_id", F.col("fill").alias("offset"), "free", "free_at").unionByName(room)
    cells = lambda at, size: F.explode(F.sequence(F.floor(F.col(at) / capacity), F.floor((F.col(at) + F.col(size) - 1) / capacity)))
    gaps = gaps.withColumn("cell", cells("free_at", "free"))
    loose = tails.where(F.col("sequence_id") >= whole).join(fill.select("sequence_id", "loose_at"), "sequence_id")
    loose = loose.select("doc_id", "row_key", "doc_tokens", "tail", (F.col("loose_at") + F.col("offset")).alias("at")).withColumn("cell", cells("at", "tail"))
    first, last = F.greatest("at", "free_at"), F.least(F.col("at") + F.col("tail"), F.col("free_at") + F.col("free"))
    cut = loose.join(gaps, "cell").where((first < last) & (F.floor(first / capacity) == F.col("cell"))).select(
        "doc_id", "row_key", "doc_tokens", (F.col("doc_tokens") - F.col("tail") + first - F.col("at")).alias("start"), (last - first).alias("length"), "sequence_id", (F.col("offset") + first - F.col("free_at")).alias("offset")
    ).checkpoint()

    # Full stretches get the sequence numbers after those.
    sums = per_block.groupBy("block").agg(F.sum("full").alias("full"))
    sums = sums.select("block", F.coalesce(F.sum("full").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    row = Window.partitionBy("block").orderBy("row_key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    long = sized.where(F.size("full_crcs") > 0).withColumn("at", F.coalesce(F.sum(F.size("full_crcs")).over(row), F.lit(0))).join(sums, "block")
    long = long.select("doc_id", "doc_tokens", (F.col("at") + F.col("earlier") + whole + len(powers)).alias("base"), F.posexplode("full_crcs").alias("i", "ids_crc32"))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    full = long.select("doc_id", (F.col("i") * F.lit(capacity).cast("long")).alias("start"), F.lit(capacity).cast("long").alias("length"), "ids_crc32", "doc_tokens", (F.col("base") + F.col("i")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    kept = kept.select("doc_id", (F.col("doc_tokens") - F.col("tail")).alias("start"), F.col("tail").alias("length"), F.col("tail_crc").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
    return full.unionByName(kept).unionByName(_slices(cut, docs, spec, end_id).select(columns))
