"""Jobs that apply the text, page and vector operators to whole tables of a data folder.

Each takes (spark, data_dir) and returns one row per document, page, vector or piece, with
digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.archives import read_archives, write_archives
from payrisk.llm.bpe import encode_texts
from payrisk.llm.filter_audit import audit_filters
from payrisk.llm.languages import identify_languages, learn_languages
from payrisk.llm.licenses import scan_licenses
from payrisk.llm.mixing import score_texts
from payrisk.llm.neighbours import nearest_neighbours
from payrisk.llm.packing import pack_documents
from payrisk.llm.quality import learn_quality, score_quality
from payrisk.llm.similar_vectors import similar_vectors
from payrisk.llm.simhash import near_duplicates
from payrisk.llm.substrings import remove_repeats
from payrisk.session import scratch_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Held-out documents: those whose id has remainder 2 under a CRC-32 of its digits."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 2, F.lit(False))


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary in a folder of tokenizer files (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document, how many stand in runs of 20 seen earlier, and a digest of the rest."""
    # Larger groups shuffle less; a job of its own has the memory for them.
    kept = remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"), size=20, group_bytes=12 << 20)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned without the held-out quarter."""
    docs = _table(spark, data_dir, "documents")
    languages = learn_languages(docs.where(~_fold(4)))
    return identify_languages(docs.select("doc_id", "text"), languages).select("doc_id", _fold(4).alias("held_out"), "lang_pred", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, learned without the held-out seventh."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", (~_fold(7)).alias("learn"))
    return score_texts(docs).select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder and list what reads back from them."""
    folder = scratch_path(spark, "archives")
    if "://" not in folder:
        folder = "file://" + os.path.abspath(folder.removeprefix("file:"))
    write_archives(_table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of cosine 0.95 or more between all vectors, and their groups."""
    return similar_vectors(_table(spark, data_dir, "embeddings"), least=0.95)


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle=4, distance=4)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' tokens, packed into training sequences of 2,048."""
    return pack_documents(_table(spark, data_dir, "documents"), vocabulary_path(), capacity=2048, end_id=1)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of the text they decode to."""
    coded = encode_texts(_table(spark, data_dir, "documents"), vocabulary_path())
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and templates in every document; the score is the share of words inside them."""
    found = scan_licenses(_table(spark, data_dir, "documents"))
    plain = F.filter("matches", lambda m: m["phrase"])
    starts = F.transform(plain, lambda m: m["start"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(plain).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(plain).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        (F.col("covered") / F.greatest("n_words", F.lit(1))).alias("score"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned without the held-out fifth of the labels."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(docs, learn_quality(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each language's documents, in every order.

    A: under 100 words; B: under 80 % of the words distinct; C: over 10 % capital letters;
    D: a sign such as # or | in it; E: a copy of an earlier document.
    """
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, data_dir, "documents").withColumn("words", F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)))
    docs = docs.withColumns({"n_words": F.size("words"), "n_distinct": F.size(F.array_distinct("words"))})
    filters = {
        "A": F.col("n_words") < 100,
        "B": 100 * F.col("n_distinct") < 80 * F.col("n_words"),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
        "E": None,
    }
    return audit_filters(docs, filters, _table(spark, data_dir, "labels"))
