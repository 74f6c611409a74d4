"""How text filters interact: what each removes, in every order they can be applied.

1. Each document gets a mask with a bit for every filter that it fails, and documents are
   counted by part and mask. All that follows works on these few counts.
2. A recursive query starts from the empty order and every mask. Each level extends an order
   by a filter that it hasn't used, carries the bits of those applied, and says for each mask
   whether documents like that go at this step, have gone before, or stay.
3. Joined to the counts by mask, the levels give every step's figures in every part.

Whether a text repeats an earlier one is a filter too. Documents are counted once as if all
were repeats, and the first of each text is then counted out, so no text is joined to its
copies. Null texts are empty. Null parts are the empty string. A doc_id that repeats isn't
earlier than itself, and rows without one are neither repeats nor repeated.
"""

from __future__ import annotations

from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chromalog.llm.tasks import read_table
from chromalog.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Filters by letter, each with what makes a document fail it.
TEXT_FILTERS = {
    "A": "size(words) < 50",
    "B": "100 * size(array_distinct(words)) < 65 * size(words)",
    "C": "100 * regexp_count(text, '[A-Z]') > 5 * char_length(text)",
    "D": "text RLIKE '[#$%&*|]'",
}
REPEATED = "E"

ORDERS_SQL = """
WITH RECURSIVE steps(filter_order, letter, step, applied, bit, unused, mask) AS (
  SELECT '', '', 0, 0, 0, filters, mask FROM {masks}
  UNION ALL
  SELECT concat(filter_order, next.letter), next.letter, step + 1, applied | bit, next.bit, array_except(unused, array(next)), mask
  FROM steps LATERAL VIEW explode(unused) AS next
)
SELECT filter_order, letter, step, mask,
  mask & (applied | bit) = 0 AS kept,
  mask & bit <> 0 AND mask & applied = 0 AS removed,
  mask & bit <> 0 AND mask & applied <> 0 AS redundant,
  mask = bit AS unique_fails
FROM steps WHERE step > 0
"""


def fails(conditions: dict[str, str]) -> Column:
    """A bit for each condition that holds, the first one lowest."""
    return sum((F.when(F.expr(c), 1 << i).otherwise(0) for i, c in enumerate(conditions.values())), F.lit(0))


def mask_counts(documents: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """(part, mask, documents, good, toxic): the documents of a part that fail just the filters of a mask."""
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    marked = texts.withColumn("words", words).select("doc_id", "part", fails(TEXT_FILTERS).alias("mask"), F.unhex(F.sha2("text", 256)).alias("same"))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    kinds = ["part", "mask", "good", "toxic"]
    rows = materialize(marked.join(known, "doc_id", "left").fillna(0, ["good", "toxic"]).groupBy("doc_id", "same", *kinds).count())
    # All rows of the smallest doc_id with a text, of which there is one unless ids repeat.
    own = rows.where("doc_id IS NOT NULL").groupBy("doc_id", "same").agg(F.sort_array(F.collect_list(F.struct(*kinds, "count"))).alias("rows"))
    first = own.groupBy("same").agg(F.min(F.struct("doc_id", "rows")).alias("first")).selectExpr("inline(first.rows)")
    first = first.unionByName(rows.where("doc_id IS NULL").select(*kinds, "count"))
    repeated = F.col("mask") + F.lit(1 << len(TEXT_FILTERS))
    every = rows.select(*kinds, "count").withColumn("mask", repeated)
    counted_out = first.withColumn("mask", repeated).withColumn("count", -F.col("count"))
    total = lambda c: F.sum(F.col("count") * F.col(c)).alias(c)
    return every.union(counted_out).union(first).groupBy("part", "mask").agg(F.sum("count").alias("documents"), total("good"), total("toxic"))


def filter_interactions(documents: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """One row for every part, order of the filters and step in it.

    ``labels`` has doc_id, quality and toxic. Labels that repeat a doc_id count as 1 if one of them does.
    """
    spark = documents.sparkSession
    letters = [*TEXT_FILTERS, REPEATED]
    filters = F.array(*(F.struct(F.lit(x).alias("letter"), F.lit(1 << i).alias("bit")) for i, x in enumerate(letters)))
    masks = spark.range(0, 1 << len(letters), numPartitions=1).select(F.col("id").cast("int").alias("mask"), filters.alias("filters"))
    levels = spark.sql(ORDERS_SQL, masks=masks)
    count = lambda when, what="documents": F.sum(F.when(F.col(when), F.col(what)).otherwise(0))
    steps = mask_counts(documents, labels, part).join(F.broadcast(levels), "mask").groupBy("part", "filter_order", "letter", "step").agg(
        *(count(c).alias(c) for c in ("kept", "removed", "redundant", "unique_fails")), count("removed", "good").alias("good_lost"), count("removed", "toxic").alias("toxic_lost"))
    # An order of the first filters stands for all whole orders that begin with it.
    orders = levels.where(F.col("step") == len(letters)).select(F.col("filter_order").alias("whole")).distinct()
    ways = F.element_at(F.array(*(F.lit(factorial(len(letters) - 1 - i)) for i in range(len(letters)))), F.col("step"))
    share = steps.groupBy("part", "letter").agg(F.sum(F.col("removed") * ways).alias("shapley"))
    begins = orders.select("whole", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step")).withColumn("filter_order", F.expr("left(whole, step)"))
    out = steps.join(share, ["part", "letter"]).join(F.broadcast(begins), ["filter_order", "step"])
    return out.select("part", F.col("whole").alias("filter_order"), "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def source_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of every source of the documents."""
    return filter_interactions(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
