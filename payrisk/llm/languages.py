"""Language identification with language-bitmask n-gram filters.

A table of bit masks holds a Bloom filter for each language, sliced by bit: an n-gram's
masks, combined by AND, are all languages that contain it. The n-grams of a text are counted
per language, the share of false hits that each filter gives is taken off, and the language
with the largest share is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.textbytes import LOWER, byte_class, row_chunks, text_bytes

#: ASCII letters and all bytes of non-ASCII signs; the rest counts as a space.
_LETTER = byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_FOLDED = np.where(_LETTER, LOWER, 0x20).astype(np.uint8)
_ASCII_LETTER = byte_class((0x41, 0x5A), (0x61, 0x7A))
_ANY_LETTER = regex.compile(r"\p{L}")
#: Bytes in an n-gram.
_GRAM = 4


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """n-gram codes of all rows, and the number before each row; a row is padded with spaces."""
    rows = len(offsets) - 1
    line = np.full(len(data) + _GRAM * rows, 0x20, np.uint8)
    edges = offsets + _GRAM * np.arange(rows + 1)
    line[np.arange(len(data)) + np.repeat(_GRAM * np.arange(rows) + 1, np.diff(offsets))] = _FOLDED[data]
    codes = np.zeros(max(len(line) - _GRAM + 1, 0), np.uint32)
    for i in range(_GRAM):
        codes = codes << np.uint32(8) | line[i : len(line) - _GRAM + 1 + i]
    return codes, np.minimum(edges, len(codes))


class LanguageFilter:
    """Bit-sliced Bloom filters: one table of mask words for every 64 languages."""

    def __init__(self, profiles: dict[str, np.ndarray], bits: int = 18, probes: int = 2):
        self.names, self.bits, self.probes = sorted(profiles), bits, probes
        word = np.uint8 if len(self.names) <= 8 else np.uint64
        self.masks = np.zeros((-(-len(self.names) // 64), 1 << bits), word)
        for i, name in enumerate(self.names):
            for slots in self._slots(profiles[name]):
                self.masks[i // 64, slots] |= word(1 << i % 64)
        fill = np.array([(self.masks[i // 64] >> word(i % 64) & word(1)).mean() for i in range(len(self.names))])
        self.false_hits = fill**probes

    def _slots(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        for i in range(self.probes):
            yield codes * np.uint32((0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)[i]) >> np.uint32(32 - self.bits)

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Share of each row's n-grams that each language contains, corrected for false hits."""
        codes, edges = _grams(data, offsets)
        sizes = np.maximum(np.diff(edges), 1)
        out = np.zeros((len(sizes), len(self.names)))
        for first, masks in zip(range(0, len(self.names), 64), self.masks, strict=True):
            held = None
            for slots in self._slots(codes):
                held = masks[slots] if held is None else held & masks[slots]
            for i, wrong in enumerate(self.false_hits[first : first + 64]):
                hits = np.append(0, np.cumsum(held >> held.dtype.type(i) & held.dtype.type(1), dtype=np.int64))
                out[:, first + i] = np.maximum((np.diff(hits[edges]) / sizes - wrong) / max(1 - wrong, 1e-9), 0)
        return out


def learn_languages(labelled: DataFrame, per_language: int = 4000, profile: int = 20_000) -> LanguageFilter:
    """Filters from labelled texts (`text`, `lang`).

    At most about `per_language` texts of each language are read, chosen by a hash of the text.
    A language's profile is its `profile` most frequent n-grams that are at least half as frequent
    there as in any other language.
    """
    labelled = labelled.where("text is not null and lang is not null").select("lang", F.col("text").cast("string").alias("text"))
    sizes = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilter({})
    share = F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, int(min(1.0, per_language / n) * (1 << 20)))))
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] + 1)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            langs = np.array(batch.column("lang").to_pylist(), object)
            for a, b in row_chunks(offsets):
                codes, edges = _grams(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                owner = np.repeat(np.arange(b - a), np.diff(edges))
                for lang in set(langs[a:b]):
                    found, n = np.unique(codes[(langs[a:b] == lang)[owner]], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(n, pa.int64())], names=["lang", "gram", "n"])

    counted = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).where("n > 2")
    rows = counted.toArrow().to_pandas()
    rows["share"] = rows.n / rows.groupby("lang").n.transform("sum")
    rows = rows[rows.share >= 0.5 * rows.groupby("gram").share.transform("max")]
    rows = rows.sort_values(["lang", "n", "gram"], ascending=[True, False, True]).groupby("lang").head(profile)
    found = {lang: own.gram.to_numpy().astype(np.uint32) for lang, own in rows.groupby("lang")}
    return LanguageFilter({lang: found.get(lang, np.zeros(0, np.uint32)) for lang in sizes})


def identify_languages(docs: DataFrame, languages: LanguageFilter, unknown: str = "und") -> DataFrame:
    """Predicted language of every whole text (`doc_id`, `text`).

    Returns one row per input row, with all its columns, `lang_pred` and `score` (0 to 1: the
    winner's part of all languages' shares); these replace columns of the same names. Texts that
    are null or have no letter get `unknown` and 0; ties go to the first name. Only the text
    decides. An empty table gives no rows.
    """
    docs = docs.drop("lang_pred", "score")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index("text")).cast(pa.string())
            data, offsets = text_bytes(column)
            names, scores = [], []
            for a, b in row_chunks(offsets):
                part, edges = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                letters = np.diff(np.append(0, np.cumsum(_ASCII_LETTER[part]))[edges]) > 0
                for i in np.flatnonzero(~letters):
                    letters[i] = bool(_ANY_LETTER.search(column[a + int(i)].as_py() or ""))
                if not languages.names:
                    letters[:] = False
                    best, score = np.zeros(b - a, int), np.zeros(b - a)
                else:
                    shares = languages.shares(part, edges)
                    best, score = shares.argmax(1), shares.max(1) / np.maximum(shares.sum(1), 1e-12)
                names += [languages.names[i] if known else unknown for i, known in zip(best, letters, strict=True)]
                scores.append(np.where(letters, score, 0.0))
            out = batch.append_column("lang_pred", pa.array(names, pa.string()))
            yield out.append_column("score", pa.array(np.concatenate([np.zeros(0), *scores])))

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{columns}, lang_pred string, score double")
