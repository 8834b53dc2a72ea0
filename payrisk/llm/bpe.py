"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

Texts are split into pieces by the vocabulary's pattern. The symbols of all pieces not met
before lie in one flat array; each round finds the lowest-ranked pair of every piece by
binary search over the sorted pair keys and merges it everywhere in that piece.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Contractions, then words, numbers and other signs with one space before them, then white space.
PIECES = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
_NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies, as letter -> byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCoder:
    """Encoder and decoder of one vocabulary file (`tokenizers` JSON, byte-level BPE)."""

    def __init__(self, spec: dict, cache_size: int = 500_000):
        letters = byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: raw(t) for t, i in vocab.items() if t not in self.special}
        self.tokens |= {i: t.encode() for t, i in self.special.items()}
        self.byte_id = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.byte_id[b] = vocab[letter]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.pieces = regex.compile(PIECES)
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.cache: dict[str, bytes] = {}
        self.cache_size = cache_size

    @staticmethod
    @lru_cache(maxsize=2)
    def parse(text: str) -> BytePairCoder:
        """The coder of a vocabulary file's text; one stays in each worker process."""
        return BytePairCoder(json.loads(text))

    def _rank(self, left: np.ndarray, right: np.ndarray, joined: np.ndarray) -> np.ndarray:
        """Rank of each symbol pair, or _NO_RANK if it has none or spans two pieces."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & joined, self.ranks[at], _NO_RANK)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece, as little-endian unsigned 32-bit integers."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        begin = np.cumsum(lengths) - lengths
        symbols = self.byte_id[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), lengths)
        done, count = np.zeros(len(symbols), "<u4"), np.zeros(len(pieces), np.int64)
        rank = np.append(self._rank(symbols[:-1], symbols[1:], owner[:-1] == owner[1:]), _NO_RANK)[: len(symbols)]
        while len(symbols):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(np.append(first, len(owner)))
            best = np.minimum.reduceat(rank, first)
            if (best == _NO_RANK).any():
                ended = np.repeat(best == _NO_RANK, sizes)
                within = np.arange(len(owner)) - np.repeat(first, sizes)
                done[(begin[owner] + within)[ended]] = symbols[ended]
                count[owner[first]] = sizes
                symbols, owner, rank = symbols[~ended], owner[~ended], rank[~ended]
                sizes, best = sizes[best != _NO_RANK], best[best != _NO_RANK]
            take = np.flatnonzero(rank == np.repeat(best, sizes))
            # In a run such as "aaa" the pairs overlap: every second one is merged, from the left.
            runs = np.flatnonzero(np.diff(take, prepend=-2) != 1)
            if len(runs) < len(take):
                take = take[(np.arange(len(take)) - np.repeat(runs, np.diff(np.append(runs, len(take))))) % 2 == 0]
            symbols[take] = self.merged[rank[take]]
            keep = np.ones(len(symbols), bool)
            keep[take + 1] = False
            symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
            # Only the pairs beside a merged symbol have changed.
            at = take - np.arange(len(take))
            at = np.concatenate([at, at[at > 0] - 1])
            after = np.minimum(at + 1, len(symbols) - 1)
            rank[at] = self._rank(symbols[at], symbols[after], (owner[at] == owner[after]) & (after > at))
        ids = done.tobytes()
        return [ids[4 * a : 4 * (a + n)] for a, n in zip(begin.tolist(), count.tolist(), strict=True)]

    def _ordinary(self, texts: list[str]) -> list[bytes]:
        found = [self.pieces.findall(t) for t in texts]
        new = list(set().union(*found).difference(self.cache))
        if len(self.cache) + len(new) > self.cache_size:
            self.cache = {}
            new = list(set().union(*found))
        self.cache.update(zip(new, self.merge([p.encode() for p in new]), strict=True))
        return [b"".join(map(self.cache.__getitem__, pieces)) for pieces in found]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids (unsigned 32-bit) of each text; null counts as empty."""
        parts = [self.split.split(t or "") if self.split else [t or ""] for t in texts]
        ids = iter(self._ordinary([p for ps in parts for p in ps if p not in self.special]))
        mark = {t: np.uint32(i).tobytes() for t, i in self.special.items()}
        return [np.frombuffer(b"".join(mark[p] if p in mark else next(ids) for p in ps), "<u4") for ps in parts]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


def text_groups(texts: list[str | None], limit: int = 1 << 20) -> Iterator[list[str | None]]:
    """Consecutive texts of about `limit` characters together."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= limit:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode_texts(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text, and the text that these ids decode to.

    `vocabulary` is the path of the vocabulary file on the driver. Returns one row per input
    row: the key, `ids` (binary: little-endian unsigned 32-bit integers) and `decoded`. Null
    and empty texts have no ids and decode to the empty text; repeated rows are each encoded;
    other columns are not read. An empty table gives no rows.
    """
    with open(vocabulary, encoding="utf-8") as f:
        spec = f.read()
    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairCoder.parse(spec)
        for batch in batches:
            at = 0
            for group in text_groups(batch.column("text").to_pylist()):
                ids = coder.encode(group)
                columns = [batch.column("key").slice(at, len(group)), pa.array([i.tobytes() for i in ids], pa.binary()), pa.array(map(coder.decode, ids), pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=[key, "ids", "decoded"])
                at += len(group)

    return rows.mapInArrow(run, f"`{key}` {rows.schema['key'].dataType.simpleString()}, ids binary, decoded string")
