"""Stretches of text in which the same few words repeat again and again.

The words of many texts are compressed together to one grammar by Re-Pair: in rounds, the most
frequent pairs of neighbouring symbols become new symbols, until no pair occurs twice; what is
left of a text is then paired up to a single root. Every repeated stretch crosses the boundary
between the two halves of some symbol, so it is enough to look at each symbol's boundary once,
however often the symbol occurs, and to carry what is found to all places where it was derived.
Parts of one stretch that were found in several symbols merge to the longest.

A text's runs depend on that text alone: the grammar only shares work between texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from payrisk.llm.textbytes import mix, row_chunks, text_bytes, word_hashes, word_spans

#: Boundaries and periods that are tried at once.
_SLICE = 1 << 22
_PRIME = (1 << 31) - 1
_NO_RUNS = np.zeros((0, 3), np.int64)


class _Sums:
    """Tells whether stretches of words are equal, by polynomial sums modulo a prime.

    Sums modulo 2**64 would take some unequal self-similar sequences of two words for equal.
    """

    def __init__(self, words: np.ndarray):
        base = np.array([[1_000_003_337], [1_431_655_777]])
        power = np.ones((2, 1), np.int64)
        while power.shape[1] <= len(words):
            power = np.hstack([power, power * (power[:, -1:] * base % _PRIME) % _PRIME])
        self._power = power[:, : len(words) + 1]
        seeds = np.array([[0x51ED270B], [0x2545F491]], np.uint64)
        values = (mix(words.astype(np.uint64) + (seeds << np.uint64(32))) % np.uint64(_PRIME)).astype(np.int64)
        self._sum = np.zeros((2, len(words) + 1), np.int64)
        np.cumsum(values * self._power[:, :-1] % _PRIME, axis=1, out=self._sum[:, 1:])
        self._sum %= _PRIME

    def equal(self, at: np.ndarray, apart: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether the `size` words from `at` equal those that start `apart` words later."""
        near = (self._sum[:, at + size] - self._sum[:, at]) % _PRIME * self._power[:, apart] % _PRIME
        return (near == (self._sum[:, at + apart + size] - self._sum[:, at + apart]) % _PRIME).all(0)

    def extent(self, at: np.ndarray, apart: np.ndarray, limit: np.ndarray, step: int) -> np.ndarray:
        """How many words on (`step` 1) or back (-1) from `at` equal those `apart` words later."""
        found = np.zeros(len(at), np.int64)
        size = 1 << int(limit.max(initial=0)).bit_length()
        while size:
            some = np.flatnonzero(found + size <= limit)
            start = at[some] + found[some] if step > 0 else at[some] - found[some] - size + 1
            found[some[self.equal(start, apart[some], np.int64(size))]] += size
            size >>= 1
        return found


def _pair_places(priority: np.ndarray) -> np.ndarray:
    """Places of pairs that don't overlap, taken in order of priority; 0 is no pair, the last entry is 0."""
    left, taken = np.flatnonzero(priority), []
    while len(left):
        best = left[(priority[left] > priority[left - 1]) & (priority[left] > priority[left + 1])]
        taken.append(best)
        priority[best - 1] = priority[best] = priority[best + 1] = 0
        left = left[priority[left] > 0]
    return np.sort(np.concatenate(taken)) if taken else left


def _grammar(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair over all rows: start, middle and end of each symbol's first place; symbol and start of all places."""
    symbol, start = words.astype(np.int64), np.arange(len(words))
    end, row, new = start + 1, np.repeat(np.arange(len(first) - 1), np.diff(first)), np.ones(len(words), bool)
    names, known, spans, symbols, places = int(words.max(initial=0)) + 1, 0, [], [], []

    def replace(at: np.ndarray, which: np.ndarray) -> None:
        nonlocal symbol, start, end, row, new, known
        _, sample, own = np.unique(which, return_index=True, return_inverse=True)
        spans.append(np.column_stack([start[at], start[at + 1], end[at + 1]])[sample])
        symbols.append(known + own)
        places.append(start[at])
        symbol[at], end[at] = names + known + own, end[at + 1]
        new[:] = False
        new[at] = True
        known += len(sample)
        keep = np.ones(len(symbol), bool)
        keep[at + 1] = False
        symbol, start, end, row, new = symbol[keep], start[keep], end[keep], row[keep], new[keep]

    while len(symbol) > 1:
        # Pairs of two old symbols are rare: common ones went or lost a symbol in the round before.
        here = np.flatnonzero((row[1:] == row[:-1]) & (new[1:] | new[:-1]))
        pairs, which, count = np.unique(symbol[here] * (names + known) + symbol[here + 1], return_inverse=True, return_counts=True)
        if not (count > 1).any():
            break
        rank = np.empty(len(pairs), np.int64)
        rank[np.lexsort((mix(pairs.astype(np.uint64)), count))] = np.arange(1, len(pairs) + 1)
        priority, kind = np.zeros(len(symbol) + 1, np.int64), np.full(len(symbol) + 1, -1)
        kind[here] = which
        priority[here] = np.where(count > 1, 2 * rank, 0)[which]
        # Where one pair overlaps itself, as in a a a a, every second place goes first.
        change = np.flatnonzero(np.diff(kind, prepend=-2))
        offset = np.arange(len(kind)) - np.repeat(change, np.diff(np.append(change, len(kind))))
        priority[(priority > 0) & (offset % 2 == 0)] += 1
        at = _pair_places(priority)
        replace(at, kind[at])
    while True:
        own = np.arange(len(row)) - np.searchsorted(row, row)
        at = np.flatnonzero((own[:-1] % 2 == 0) & (row[1:] == row[:-1]))
        if not len(at):
            break
        replace(at, at)
    if not spans:
        return _NO_RUNS, np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(spans), np.concatenate(symbols), np.concatenate(places)


def _boundary_runs(words: np.ndarray, spans: np.ndarray, least: int, repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs over the boundary of each span, cut at the span's ends: span, and (start, end, period)."""
    sums = _Sums(words)
    start, middle, end = spans.T
    longest = np.where(end - start >= least, (end - start) // repeats, 0)
    owners, found = [np.zeros(0, np.int64)], [_NO_RUNS]
    # A run of four periods or more has two of them on one side of the boundary.
    for side, room in ((1, (end - middle) // 2), (-1, (middle - start) // 2)):
        tries = np.minimum(longest, room)
        some = np.flatnonzero(tries)
        total = np.cumsum(tries[some])
        for a in range(0, int(total[-1]) if len(total) else 0, _SLICE):
            index = np.arange(a, min(a + _SLICE, total[-1]))
            place = np.searchsorted(total, index, "right")
            owner, period = some[place], index - total[place] + tries[some[place]] + 1
            near = middle[owner] if side > 0 else middle[owner] - 1
            same = words[near] == words[near + side * period]
            owner, period = owner[same], period[same]
            at = middle[owner] if side > 0 else middle[owner] - 2 * period
            square = sums.equal(at, period, period)
            owner, period = owner[square], period[square]
            at = middle[owner] if side > 0 else middle[owner] - period
            low = at - sums.extent(at - 1, period, at - start[owner], -1)
            high = at + period + sums.extent(at, period, end[owner] - at - period, 1)
            long = high - low >= np.maximum(least, repeats * period)
            owners.append(owner[long])
            found.append(np.column_stack([low, high, period])[long])
    owner, runs = np.concatenate(owners), np.concatenate(found)
    keep = _smallest_periods(runs, owner)
    return owner[keep], runs[keep]


def _smallest_periods(runs: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Of the runs of one owner over the same words, the one with the smallest period."""
    order = np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0], owner))
    key = np.column_stack([owner, runs[:, :2]])[order]
    return order[np.append(True, (np.diff(key, axis=0) != 0).any(1))[: len(order)]]


def word_runs(words: np.ndarray, first: np.ndarray, least: int = 6, repeats: int = 4) -> np.ndarray:
    """(start, end, period) of all runs in rows of word numbers, by start and period; `first` are the rows' borders."""
    spans, symbols, places = _grammar(words, first)
    owner, runs = _boundary_runs(words, spans, least, repeats)
    if not len(runs):
        return _NO_RUNS
    order = np.argsort(symbols, kind="stable")
    count = np.bincount(symbols, minlength=len(spans))
    begin = np.cumsum(count) - count
    copies = count[owner]
    which = np.repeat(np.arange(len(owner)), copies)
    derived = order[begin[owner][which] + np.arange(len(which)) - np.repeat(np.cumsum(copies) - copies, copies)]
    shift = places[derived] - spans[owner[which], 0]
    runs = runs[which] + np.column_stack([shift, shift, np.zeros_like(shift)])
    # Of one period's runs, those inside another one are parts of it.
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    reach = np.maximum.accumulate(runs[:, 2] * (len(words) + 1) + runs[:, 1])
    runs = runs[np.append(True, np.diff(reach) > 0)]
    runs = runs[_smallest_periods(runs, np.zeros(len(runs), np.int64))]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _kept_text(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, gone: np.ndarray) -> pa.Array:
    """The words that aren't gone, joined by one space, by row."""
    kept = np.flatnonzero(~gone)
    row = np.searchsorted(first, kept, "right")
    joined = np.append(row[1:] == row[:-1], False)[: len(kept)]
    change = np.bincount(starts[kept], minlength=len(data) + 2)[: len(data) + 2] - np.bincount(ends[kept] + joined, minlength=len(data) + 2)
    mask = np.cumsum(change)[: len(data)] > 0
    spaced = data.copy()
    spaced[ends[kept][joined]] = 0x20
    edges = np.append(0, np.cumsum(mask))[offsets]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(spaced[mask])])


def find_runs(docs: DataFrame, least: int = 6, repeats: int = 4) -> DataFrame:
    """Periodic runs of each text, and the text with one period left of each.

    A run is a stretch of words in which each word equals the one `period` words before, with the
    smallest such period, at least `least` words and `repeats` periods (4 or more) long, and as
    long as it can be. Returns the rows and columns of `docs` (`text` and any others) with

    * `n_words` long;
    * `runs` array<struct<start, length, period>>, by start and then period, in words from 0;
    * `collapsed` string: all words but those that a run covers after its first period, joined
      by one space;

    which replace columns of these names. Null and empty texts have no words, no runs and an empty
    `collapsed`; repeated rows are treated alike; an empty table gives no rows. A text is handled
    whole in one task, which takes about 300 bytes of memory for each of its words.
    """
    if repeats < 4:
        raise ValueError("runs of fewer than four periods are not supported")
    docs = docs.drop("n_words", "runs", "collapsed")
    added = StructType.fromDDL("n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for a, b in row_chunks(offsets):
                part, edges = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                starts, ends, first = word_spans(part, edges)
                words = np.unique(word_hashes(part, starts, ends), return_inverse=True)[1]
                low, high, period = word_runs(words, first, least, repeats).T
                change = np.bincount(low + period, minlength=len(words) + 1) - np.bincount(high, minlength=len(words) + 1)
                borders = pa.array(np.searchsorted(low, first).astype(np.int32))
                row_start = first[np.searchsorted(first, low, "right") - 1]
                runs = pa.StructArray.from_arrays([pa.array(low - row_start), pa.array(high - low), pa.array(period)], names=["start", "length", "period"])
                kept = _kept_text(part, edges, starts, ends, first, np.cumsum(change)[:-1] > 0)
                columns = [*batch.slice(a, b - a).columns, pa.array(np.diff(first)), pa.ListArray.from_arrays(borders, runs), kept.cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, *added.names])

    return docs.mapInArrow(search, StructType([*docs.schema, *added]))
