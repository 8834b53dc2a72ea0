"""Substring de-duplication with prefix-partitioned suffix trees.

Every word that has `size` words from it on starts a suffix. Suffixes are split into groups that
fit a task's memory by a prefix of their words: one word where that is rare enough, more words
where many suffixes share it. Inside a group, the nodes of the suffix tree at a depth of `size`
words are the repeats: suffixes below one node start with the same words, and all but the first
of them are repetitions. Overlapping repetitions join to the maximal repeated stretches.

Suffixes travel as 64-bit hashes of their first `size` words, not as text. Where even `size` words
are too common for one group, as in a text with very many copies, the first place of such a run is
found beforehand by partial minima, and its repetitions are told apart where they are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from payrisk.llm.textbytes import WordWindows, find_sorted, pack_halves, row_chunks, text_bytes, unpack_halves, word_hashes, word_spans

#: Bytes of text whose suffixes, or whose texts, meet in one task's memory.
_GROUP_BYTES = 6 << 20


def _suffixes(column: pa.Array, size: int) -> Iterator[tuple[int, WordWindows, np.ndarray, np.ndarray, np.ndarray]]:
    """Per chunk of rows: first row, windows, suffix starts, the row of each start, words before each row."""
    data, offsets = text_bytes(column)
    for a, b in row_chunks(offsets, 1 << 20):
        part, edges = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        starts, ends, first = word_spans(part, edges)
        counts = np.maximum(np.diff(first) - size + 1, 0)
        row = np.repeat(np.arange(b - a), counts)
        at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + first[row]
        yield a, WordWindows(word_hashes(part, starts, ends)), at, row, first


def _prefix_plan(docs: DataFrame, rows: int, groups: int, size: int) -> list[np.ndarray]:
    """Prefixes shared by too many suffixes for one group, by length up to `size`, from a sample.

    The sample (`64 * groups` suffixes are aimed at) only moves group borders, never results. Each
    length has fewer than `2 * groups` such prefixes.
    """
    share = min(1.0, 4.0 * groups / max(rows, 1))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(3)
        for batch in batches:
            for _, windows, at, row, _ in _suffixes(batch.column("text"), size):
                if len(at):
                    some = at[rng.integers(0, len(at), 16 * len(np.unique(row)))]
                    paths = np.stack([windows.hashes(some, n) for n in range(1, size + 1)], 1)
                    yield pa.RecordBatch.from_arrays([pa.array([paths.tobytes()], pa.binary())], names=["paths"])

    sample = docs.where(F.pmod(F.col("row_key"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20)) + 1)).select("text")
    found = [np.frombuffer(r[0], np.uint64).reshape(-1, size) for r in sample.mapInArrow(run, "paths binary").collect()]
    paths, plan = np.concatenate(found) if found else np.zeros((0, size), np.uint64), []
    limit = max(4, len(paths) / (2 * groups))
    for depth in range(size):
        prefix, counts = np.unique(paths[:, depth], return_counts=True)
        plan.append(prefix[counts > limit])
        paths = paths[np.isin(paths[:, depth], plan[-1])]
        if not len(plan[-1]):
            break
    return plan


def _first_places(docs: DataFrame, common: np.ndarray, size: int) -> np.ndarray:
    """Id, row key and word of the first place of each run of `size` words in a sorted array of hashes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column("id").to_numpy(), batch.column("row_key").to_numpy()
            for a, windows, at, row, first in _suffixes(batch.column("text"), size):
                held, place = find_sorted(windows.hashes(at, size), common)
                word, own_ids, own_keys = (at - first[row])[held], ids[a + row[held]], keys[a + row[held]]
                order = np.lexsort((word, own_keys, own_ids, place))
                found, start = np.unique(place[order], return_index=True)
                top = order[start]
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in (found, own_ids[top], own_keys[top], word[top])], names=["place", "id", "row_key", "word"])

    places = docs.mapInArrow(run, "place long, id long, row_key long, word long")
    out = np.zeros((len(common), 3), np.int64)
    for place, first in places.groupBy("place").agg(F.min(F.struct("id", "row_key", "word"))).collect():
        out[place] = first
    return out


def _prefix_groups(windows: WordWindows, at: np.ndarray, plan: list[np.ndarray], groups: int) -> np.ndarray:
    """The group of each suffix: its shortest prefix that is not in the plan decides."""
    prefix, open_ = windows.hashes(at, 1), np.arange(len(at))
    for depth, crowded in enumerate(plan):
        if not len(crowded) or not len(open_):
            break
        place = np.minimum(np.searchsorted(crowded, prefix[open_]), len(crowded) - 1)
        open_ = open_[crowded[place] == prefix[open_]]
        prefix[open_] = windows.hashes(at[open_], depth + 2)
    return (prefix % np.uint64(groups)).astype(np.int64)


def _repeats(table: pa.Table, buckets: int) -> pa.Table:
    """Suffixes of one group that are not the first below their node, by the bucket of their row."""
    read = lambda name, kind: np.concatenate([np.frombuffer(v.as_buffer(), kind) for v in table.column(name)])
    if table.column("group")[0].as_py() < 0:  # repetitions of common runs, by bucket already
        return pa.table({"bucket": -1 - table.column("group").to_numpy(), "row_keys": table.column("row_keys"), "words": table.column("words")})
    hashes, ids, keys, counts = (read(*x) for x in (("hashes", np.uint64), ("ids", np.int64), ("row_keys", np.int64), ("counts", np.uint32)))
    words = np.concatenate([unpack_halves(v.as_buffer()) for v in table.column("words")])
    order = np.lexsort((keys, ids))
    new = np.append(True, (np.diff(ids[order]) != 0) | (np.diff(keys[order]) != 0))
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.cumsum(new)
    position = np.repeat(rank, counts) << 32 | words
    order = np.argsort(hashes)
    same = np.diff(hashes[order]) == 0
    order = order[np.append(same, False) | np.append(False, same)]
    nodes = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0)
    if len(order):
        first = np.minimum.reduceat(position[order], nodes)
        order = order[position[order] > np.repeat(first, np.diff(np.append(nodes, len(order))))]
    order.sort()
    key, word = np.repeat(keys, counts)[order], words[order]
    bucket = key % buckets
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    parts = np.split(order, starts[1:]) if len(found) else []
    return pa.table({"bucket": pa.array(found, pa.int64()), "row_keys": pa.array([key[p].tobytes() for p in parts], pa.binary()), "words": pa.array([word[p].astype(np.uint32).tobytes() for p in parts], pa.binary())})


def _cut(text: bytes, starts: np.ndarray, size: int) -> tuple[bytes, int, int]:
    """The text without the words of the repeated stretches, its words, and how many went."""
    data = np.frombuffer(text, np.uint8)
    _, ends, _ = word_spans(data, np.array([0, len(data)]))
    if not len(starts):
        return text, len(ends), 0
    change = np.bincount(starts, minlength=len(ends) + 1) - np.bincount(starts + size, minlength=len(ends) + 1)
    gone = np.cumsum(change)[:-1] > 0
    # A removed word takes the white space before it along.
    keep = np.append(np.repeat(~gone, np.diff(ends, prepend=0)), np.full(len(data) - ends[-1], not gone.all()))
    return data[keep].tobytes(), len(ends), int(gone.sum())


def remove_repeats(docs: DataFrame, size: int = 20, group_bytes: int = _GROUP_BYTES) -> DataFrame:
    """Remove every word that a repeated run of `size` words covers, but for the run's first place.

    First is the place with the smallest doc_id (null before all), then the earliest start; all
    runs are judged on the input. Returns the rows and columns of `docs` (`doc_id`, `text` and
    any others) with the shortened text, and `n_words` and `n_removed`, which replace columns of
    these names. What stays keeps its white space. Null and empty texts have no words and stay
    as they are; exact copies of a whole row count as one row; an empty table gives no rows.
    """
    docs = docs.drop("n_words", "n_removed")
    # The other columns travel as one, so that their names can't clash with those used here.
    row = F.struct(*(c for c in docs.columns if c != "text")).alias("row")
    keyed = docs.select(row, "doc_id", F.col("text").cast("string").alias("text")).withColumn("row_key", F.xxhash64("doc_id", "text"))
    rows, total = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    groups = max(1, round(total / group_bytes))
    order = keyed.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"), "row_key", "text")
    plan = _prefix_plan(order, rows, groups, size)
    common = plan.pop() if len(plan) == size else np.zeros(0, np.uint64)
    earliest = _first_places(order, common, size) if len(common) else None
    names = ["group", "hashes", "ids", "row_keys", "counts", "words"]

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column("id").to_numpy(), batch.column("row_key").to_numpy()
            for a, windows, at, row, first in _suffixes(batch.column("text"), size):
                hashes, word = windows.hashes(at, size), (at - first[row]).astype(np.uint32)
                if len(common):
                    held, place = find_sorted(hashes, common)
                    own_keys, own_word = keys[a + row[held]], word[held]
                    again = (np.column_stack([ids[a + row[held]], own_keys, own_word]) != earliest[place]).any(1)
                    own_keys, own_word = own_keys[again], own_word[again]
                    bucket = own_keys % groups
                    for b in np.unique(bucket):
                        here = bucket == b
                        yield pa.RecordBatch.from_arrays([pa.array([-1 - b]), *(pa.array([v], pa.binary()) for v in (b"", b"", own_keys[here].tobytes(), b"", own_word[here].tobytes()))], names=names)
                    at, row, hashes, word = at[~held], row[~held], hashes[~held], word[~held]
                group = _prefix_groups(windows, at, plan, groups)
                order = np.argsort(group, kind="stable")
                found, starts = np.unique(group[order], return_index=True)
                out = []
                for part in np.split(order, starts[1:]) if len(found) else []:
                    held, count = np.unique(row[part], return_counts=True)
                    out.append((hashes[part].tobytes(), ids[a + held].tobytes(), keys[a + held].tobytes(), count.astype(np.uint32).tobytes(), pack_halves(word[part])))
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), *(pa.array([x[i] for x in out], pa.binary()) for i in range(5))], names=names)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            packed = pa.array([None if v is None else pa.compress(v, "zstd", asbytes=True) for v in (t.as_buffer() if t.is_valid else None for t in batch.column(at))], pa.binary())
            yield batch.set_column(at, "text", packed)

    def cut(texts: pa.Table, repeats: pa.Table) -> pa.Table:
        read = lambda name, kind: np.concatenate([np.zeros(0, kind), *(np.frombuffer(v.as_buffer(), kind) for v in repeats.column(name))])
        keys, words = read("row_keys", np.int64), read("words", np.uint32)
        order = np.argsort(keys, kind="stable")
        keys, words = keys[order], words[order].astype(np.int64)
        own = texts.column("row_key").to_numpy()
        results = []
        for value, length, a, b in zip(texts.column("text"), texts.column("length").to_pylist(), np.searchsorted(keys, own), np.searchsorted(keys, own, "right"), strict=True):
            if value.is_valid:
                results.append(_cut(pa.decompress(value.as_buffer(), length, "zstd", asbytes=True) if length else b"", np.unique(words[a:b]), size))
            else:
                results.append((None, 0, 0))
        text, n_words, n_removed = (pa.array([r[i] for r in results], kind) for i, kind in enumerate((pa.binary(), pa.int64(), pa.int64())))
        at = texts.schema.get_field_index("text")
        kept = texts.set_column(at, "text", text.cast(pa.string())).select(["row", "text"])
        return kept.append_column("n_words", n_words).append_column("n_removed", n_removed)

    found = order.mapInArrow(send, "group long, hashes binary, ids binary, row_keys binary, counts binary, words binary")
    repeats = found.groupBy("group").applyInArrow(lambda t: _repeats(t, groups), "bucket long, row_keys binary, words binary")
    sized = keyed.drop("doc_id").withColumns({"length": F.octet_length("text"), "bucket": F.pmod("row_key", F.lit(groups))})
    packed = sized.mapInArrow(pack, StructType([StructField(f.name, f.dataType) if f.name != "text" else StructField("text", BinaryType()) for f in sized.schema]))
    result = StructType([keyed.schema["row"], StructField("text", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())])
    shortened = packed.groupBy("bucket").cogroup(repeats.groupBy("bucket")).applyInArrow(cut, result)
    own = [F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns]
    return shortened.select(*own, "n_words", "n_removed")
