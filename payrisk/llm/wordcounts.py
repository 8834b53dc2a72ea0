"""Unigram scores of documents against the word counts of a corpus.

Words are counted inside each chunk of documents first; only the chunk's distinct words, with
the rows that hold them, meet by hash range. The task of a range knows the full counts of its
words and sends each row's share of the score back. Words so common that their rows would crowd
one range are counted beforehand, and every row adds them up where it is read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.textbytes import LOWER, find_sorted, pack_halves, row_chunks, text_bytes, unpack_halves, word_hashes, word_spans

#: Bytes of text whose word counts meet in one task's memory.
_GROUP_BYTES = 32 << 20


def _chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per chunk of rows: first row, row after the last, hashes of all lower-cased words, and their rows."""
    data, offsets = text_bytes(column)
    for a, b in row_chunks(offsets):
        part, edges = LOWER[data[offsets[a] : offsets[b]]], offsets[a : b + 1] - offsets[a]
        starts, ends, first = word_spans(part, edges)
        yield a, b, word_hashes(part, starts, ends), np.repeat(np.arange(b - a), np.diff(first))


def common_words(docs: DataFrame, rows: int, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of words that would crowd one of `groups` groups, and their counts in learning rows.

    A sample of tokens finds them: those with over a quarter of a group's share, so at most four
    for each group. All learning rows are counted; the sample never changes a score.
    """
    share, each = min(1.0, 8 * groups / max(rows, 1)), 64

    def draw(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(5)
        for batch in batches:
            for _, _, words, row in _chunks(batch.column("text")):
                if len(words):
                    some = words[rng.integers(0, len(words), each * len(np.unique(row)))]
                    yield pa.RecordBatch.from_arrays([pa.array(some.view(np.int64))], names=["word"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(common), np.int64)
        for batch in batches:
            for _, _, words, _ in _chunks(batch.column("text")):
                total += np.bincount(find_sorted(words, common)[1], minlength=len(common))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(common))), pa.array(total)], names=["place", "n"])

    sample = docs.where(F.pmod("row_key", F.lit(1 << 20)) < F.lit(int(share * (1 << 20)) + 1)).select("text")
    crowded = sample.mapInArrow(draw, "word long").groupBy("word").count().where(F.col("count") > max(4.0, each * share * rows / (4 * groups)))
    common = np.sort(np.array([r[0] for r in crowded.collect()], np.int64).view(np.uint64))
    counts = np.zeros(len(common), np.int64)
    if len(common):
        for place, n in docs.where("learn").select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
            counts[place] = n
    return common, counts


def unigram_scores(docs: DataFrame, group_bytes: int = _GROUP_BYTES) -> tuple[DataFrame, DataFrame]:
    """Score of each distinct `row_key` of `docs` (`row_key`, `text`, boolean `learn`).

    Returns a table of row_key, `n_known` (tokens that learning rows hold) and `log_sum` (sum of
    log10(count + 1) over all tokens), and one row with `tokens` and `distinct` of the learning
    rows. Tokens are the lower-cased white-space words and one end for each text.
    """
    total, rows, ends = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*"), F.count_if("learn")).first()
    groups = max(1, round(total / group_bytes))
    common, common_counts = common_words(docs, rows, groups)
    common_logs = np.log10(common_counts + 1)

    names = ["group", "words", "learned", "pairs", "rows", "counts", "row_keys"]
    results = ["bucket", "row_keys", "logs", "known", "ends", "tokens", "distinct"]

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, learn = batch.column("row_key").to_numpy(), batch.column("learn").to_numpy(zero_copy_only=False).astype(bool)
            for a, b, words, row in _chunks(batch.column("text")):
                # The end of each text and its common words are scored here; the sums travel by row.
                held, place = find_sorted(words, common)
                logs = np.bincount(row[held], common_logs[place], b - a) + np.log10(ends + 1)
                known = np.bincount(row[held], common_counts[place] > 0, b - a) + float(ends > 0)
                bucket = keys[a:b] % groups
                order = np.argsort(bucket, kind="stable")
                own, cut = np.unique(bucket[order], return_index=True)
                sums = [pa.array([v[p].tobytes() for p in np.split(order, cut[1:])], pa.binary()) for v in (keys[a:b], logs, known)]
                blank = pa.array([b""] * len(own), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(-1 - own), *sums, blank, blank, blank], names=names)
                words, row = words[~held], row[~held]
                if not len(words):
                    continue
                order = np.argsort(words, kind="stable")
                words, row = words[order], row[order]
                new_word = np.append(True, np.diff(words) != 0)
                pair = np.flatnonzero(new_word | np.append(True, np.diff(row) != 0))
                counts = np.diff(np.append(pair, len(words)))
                word = np.flatnonzero(new_word[pair])  # the first pair of each word
                learned = np.add.reduceat(counts * learn[a:b][row[pair]], word)
                found = words[pair[word]]
                group = ((found >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
                own, cut = np.unique(group, return_index=True)
                edge = np.append(cut, len(word))
                pairs = np.append(word, len(pair))
                out = []
                for i, j in zip(edge[:-1], edge[1:], strict=True):
                    p = slice(pairs[i], pairs[j])
                    out.append((found[i:j].tobytes(), pack_halves(learned[i:j]), pack_halves(np.diff(pairs[i : j + 1])), pack_halves(row[pair[p]]), pack_halves(counts[p]), keys[a:b].tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(own), *(pa.array([x[i] for x in out], pa.binary()) for i in range(6))], names=names)

    def score(table: pa.Table) -> pa.Table:
        if table.column("group")[0].as_py() < 0:  # sums of rows, already scored
            none = pa.array(np.zeros(len(table), np.int64))
            ones = pa.array([np.ones(len(v.as_buffer()) // 8).tobytes() for v in table.column("words")], pa.binary())
            bucket = pa.array(-1 - table.column("group").to_numpy())
            return pa.table([bucket, *(table.column(c) for c in names[1:4]), ones, none, none], names=results)
        words = [np.frombuffer(v.as_buffer(), np.uint64) for v in table.column("words")]
        found, place = np.unique(np.concatenate(words), return_inverse=True)
        learned = np.concatenate([unpack_halves(v.as_buffer()) for v in table.column("learned")])
        count = np.bincount(place, learned, len(found))
        logs, known, at = np.log10(count + 1), count > 0, 0
        sums = []
        for own, pairs, rows, counts, keys in zip(words, *(table.column(c) for c in ("pairs", "rows", "counts", "row_keys")), strict=True):
            keys = np.frombuffer(keys.as_buffer(), np.int64)
            word = np.repeat(place[at : at + len(own)], unpack_halves(pairs.as_buffer()))
            rows, counts = unpack_halves(rows.as_buffer()), unpack_halves(counts.as_buffer())
            sums.append((keys, *(np.bincount(rows, counts * v[word], len(keys)) for v in (logs, known))))
            at += len(own)
        keys, *values = (np.concatenate(x) for x in zip(*sums, strict=True))
        values.append(np.zeros(len(keys)))
        bucket = keys % groups
        order = np.argsort(bucket, kind="stable")
        own, cut = np.unique(bucket[order], return_index=True)
        parts = np.split(order, cut[1:])
        first = np.arange(len(own)) == 0
        packed = [pa.array([v[p].tobytes() for p in parts], pa.binary()) for v in (keys, *values)]
        return pa.table([pa.array(own), *packed, pa.array(np.where(first, int(count.sum()), 0)), pa.array(np.where(first, int(known.sum()), 0))], names=results)

    def add(table: pa.Table) -> pa.Table:
        read = lambda name, kind: np.concatenate([np.frombuffer(v.as_buffer(), kind) for v in table.column(name)])
        keys, place = np.unique(read("row_keys", np.int64), return_inverse=True)
        logs, known, ends = (np.bincount(place, read(c, np.float64), len(keys)) for c in ("logs", "known", "ends"))
        # A row that is there several times has as many ends, and all its sums are as many times too large.
        return pa.table({"row_key": keys, "n_known": np.rint(known / ends).astype(np.int64), "log_sum": logs / ends})

    sent = docs.select("row_key", "text", "learn").mapInArrow(send, "group long, words binary, learned binary, pairs binary, rows binary, counts binary, row_keys binary")
    parts = sent.groupBy("group").applyInArrow(score, "bucket long, row_keys binary, logs binary, known binary, ends binary, tokens long, distinct long").checkpoint()
    beforehand = {"tokens": int(common_counts.sum()) + ends, "distinct": int((common_counts > 0).sum()) + (ends > 0)}
    totals = parts.agg(*((F.coalesce(F.sum(c), F.lit(0)) + F.lit(n)).alias(c) for c, n in beforehand.items()))
    return parts.select("bucket", "row_keys", "logs", "known", "ends").groupBy("bucket").applyInArrow(add, "row_key long, n_known long, log_sum double"), totals
