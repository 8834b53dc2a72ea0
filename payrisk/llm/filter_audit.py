"""How the filters of a corpus overlap, in every order in which they could be applied.

Each filter's failing documents are stored as a table of ids. What a filter removes after some
earlier ones are its ids without theirs (a left-anti join), what it would have removed again are
the ids that it shares with them (a left-semi join). Only the set of earlier filters matters, not
their order, so each filter is joined once for each such set, and all orders are read off from that.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.session import scratch_path

#: More filters would have millions of orders.
_MOST_FILTERS = 7
#: Parts into which the copies of one text are dealt.
_SALTS = 64


def _with_copies(docs: DataFrame) -> DataFrame:
    """`copied`: whether a smaller doc_id has the same text; a very common text is spread over tasks."""
    salt = F.pmod(F.hash("key"), F.lit(_SALTS))
    firsts = docs.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    firsts = firsts.select("digest", "first_id", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt"))
    found = docs.withColumn("salt", salt).join(firsts, ["digest", "salt"], "left")
    return found.withColumn("copied", F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False))).drop("salt", "first_id", "digest")


def audit_filters(docs: DataFrame, filters: Mapping[str, Column | None], labels: DataFrame, part: str = "lang") -> DataFrame:
    """Count what each filter removes at each step of each order of the filters.

    `filters` maps a name of one letter to the condition under which a row of `docs` fails it; null
    counts as passing. None in place of a condition stands for the filter that a text fails when a
    smaller doc_id has the same text (null like empty). `labels` has the columns `doc_id`,
    `quality` and `toxic`. Returns, for each value of the column `part` (null as empty text), each
    order and each step from 1, a row with the numbers of documents

    * `kept` after the step and `removed` by it;
    * `redundant`: they fail the step's filter, but an earlier one removed them;
    * `unique_fails`: they fail no other filter;
    * `good_lost`, `toxic_lost`: removed by it, and labelled quality 1 or toxic 1;
    * `shapley`: removed by its filter, summed over all orders.

    Rows of one doc_id and text share their fate but count each. A document without an id is no
    copy, and has neither copies nor labels. Several labels of one doc_id count as their largest.
    An empty table gives no rows. The id tables stay in a new folder below the checkpoint folder.
    """
    names = sorted(filters)
    if not 0 < len(names) <= _MOST_FILTERS or any(len(n) != 1 for n in names):
        raise ValueError(f"between 1 and {_MOST_FILTERS} filters named by one letter are needed")
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "filter-audit")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    failed = [F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in filters.items() if c is not None]
    facts = docs.select(
        F.col("doc_id"),
        F.struct("doc_id", F.xxhash64(text).alias("text")).alias("key"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.sha2(text, 256).alias("digest"),
        F.array_compact(F.array(*failed, F.lit(None).cast("string"))).alias("failed"),
    )
    facts.write.parquet(f"{folder}/documents")
    facts = spark.read.parquet(f"{folder}/documents")
    copies = [n for n, c in filters.items() if c is None]
    if copies:
        facts = _with_copies(facts)
        facts = facts.withColumn("failed", F.when(F.col("copied"), F.concat("failed", F.array(*map(F.lit, copies)))).otherwise(F.col("failed")))
    marks = labels.groupBy("doc_id").agg(F.max(F.expr("int(quality = 1)")).alias("good"), F.max(F.expr("int(toxic = 1)")).alias("toxic"))
    ids = facts.join(marks, "doc_id", "left").select("key", "part", "good", "toxic", F.explode("failed").alias("filter"))
    ids.write.partitionBy("filter").parquet(f"{folder}/failures")

    bits = F.create_map(*itertools.chain(*((F.lit(n), F.lit(1 << i)) for i, n in enumerate(names))))
    ids = spark.read.schema(ids.schema).parquet(f"{folder}/failures").withColumn("bit", bits[F.col("filter")])
    ids = ids.repartition("key")
    others = F.filter(F.sequence(F.lit(0), F.lit((1 << len(names)) - 1)), lambda s: s.bitwiseAND(F.col("bit")) == 0)
    later = ids.withColumn("before", F.explode(others)).alias("later")
    earlier = ids.select("key", "bit").alias("earlier")
    same = (F.col("later.key") == F.col("earlier.key")) & (F.col("before").bitwiseAND(F.col("earlier.bit")) != 0)
    step = ["part", "filter", "before"]
    count = lambda flag: F.coalesce(F.sum(flag), F.lit(0))
    removed = later.join(earlier, same, "left_anti").groupBy(*step).agg(F.count("*").alias("removed"), count("good").alias("good_lost"), count("toxic").alias("toxic_lost"))
    redundant = later.join(earlier, same, "left_semi").groupBy(*step).agg(F.count("*").alias("redundant"))
    counts = removed.join(redundant, step, "full")

    orders = []
    for order in itertools.permutations(names):
        for i, name in enumerate(order):
            orders.append(("".join(order), i + 1, name, sum(1 << names.index(n) for n in order[:i]), (1 << len(names)) - 1 - (1 << names.index(name))))
    steps = spark.createDataFrame(orders, "filter_order string, step int, filter string, before int, rest int")
    parts = spark.read.parquet(f"{folder}/documents").groupBy("part").agg(F.count("*").alias("total"))
    # One row for each part and step is the result itself; the steps are the fixed list above.
    rows = parts.crossJoin(F.broadcast(steps)).join(counts, step, "left")
    unique = removed.select("part", "filter", F.col("before").alias("rest"), F.col("removed").alias("unique_fails"))
    rows = rows.join(unique, ["part", "filter", "rest"], "left").na.fill(0)
    rows = rows.join(rows.groupBy("part", "filter").agg(F.sum("removed").alias("shapley")), ["part", "filter"])
    so_far = Window.partitionBy("part", "filter_order").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    numbers = {"kept": F.col("total") - F.sum("removed").over(so_far)} | {c: F.col(c) for c in ("removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")}
    return rows.select("part", "filter_order", "step", *[v.cast("long").alias(k) for k, v in numbers.items()])

