"""From raw documents to packed training sequences.

Four stages, each over all that the one before it kept: documents without a language go, one
document of each near-duplicate group stays, passages that stood earlier are cut out, and the
rest is tokenized and packed. Every stage's result is written as Parquet and read again, so a
lost executor costs one stage's tasks and not the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.jobs import vocabulary_path
from payrisk.llm.languages import identify_languages, learn_languages
from payrisk.llm.packing import pack_documents
from payrisk.llm.simhash import near_duplicates
from payrisk.llm.substrings import remove_repeats
from payrisk.session import scratch_path


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text has a language; null texts and texts without letters go.

    Without any labelled text no language is known, and every text with a letter stays.
    """
    languages = learn_languages(docs)
    if not languages.names:
        return docs.where(F.col("text").cast("string").rlike(r"\p{L}"))
    # The other columns travel as one: the languages' own columns must not replace any of them.
    row = F.struct(*(c for c in docs.columns if c != "text")).alias("row")
    found = identify_languages(docs.select(row, "text"), languages).where("lang_pred <> 'und'")
    return found.select(*(F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of like SimHash fingerprints: the one with the smallest id.

    Documents without an id come after all others; equal ids are told apart by a hash of the row.
    """
    others = [c for c in docs.columns if c != "text"]
    docs = docs.withColumn("row_key", F.xxhash64("text", F.isnull("text"), *others, F.isnull("doc_id")))
    name = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key").alias("doc_id")
    groups = near_duplicates(docs.select(name, "text"), shingle=4, distance=4)
    first = groups.select(F.col("component_id.row_key").alias("row_key")).distinct()
    return docs.dropDuplicates(["row_key"]).join(first, "row_key", "left_semi").drop("row_key")


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the runs of 20 words that stood earlier.

    Null and empty texts stay as they are; of equal runs, the one with the smallest doc_id (null
    before all) and then the earliest start stays. `n_chars`, if there, is counted anew.
    """
    kept = remove_repeats(docs, size=20)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast("long"))
    return kept.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces in full sequences of 2,048.

    Null and empty texts are packed as their end token alone; repeated rows are each packed.
    """
    return pack_documents(docs, vocabulary_path(), capacity=2048, end_id=1)


STAGES = [
    ("language", keep_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
