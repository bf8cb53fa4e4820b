"""Documents that hold items of a benchmark.

An item leaks into a document if the document contains 0.8 or more of the item's
five-word shingles.  Documents are far longer than items, so the two hardly ever
have a high overlap; what counts is the share of the item.  The shingles with the
smallest hashes stand for an item, and a document that contains enough of these
is compared with the whole item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gruppetto.llm.columns import shingles
from gruppetto.llm.tables import broadcast_if_small
from gruppetto.session import materialize

CONTAINMENT = 0.8


def min_hashes(items: DataFrame) -> DataFrame:
    """``(item, hash, needed)`` from ``(item, shingles)``: the smallest hashes of each item.

    Items are parted by size.  Up to 16 shingles, all of them stand for the item and
    ``needed`` is the share that makes a leak.  From there on, each doubling of the
    size adds four hashes to sixteen, because longer items are more often damaged;
    a document needs only a third of them, which one with 0.8 of the item misses
    about once in a million times.
    """
    size = F.size("shingles")
    kept = F.when(size <= 16, size).otherwise(16 + 4 * F.floor(F.log2(size / 16.0))).cast("int")
    needed = F.when(size <= 16, F.ceil(CONTAINMENT * size)).otherwise(F.floor(kept / 3))
    return (items.withColumn("kept", kept).withColumn("needed", needed.cast("int"))
            .select("item", "needed", F.explode(F.expr("slice(array_sort(shingles), 1, kept)")).alias("hash")))


def leaked_items(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                 text_column: str = "text", item_column: str = "item_id",
                 item_text_column: str = "text") -> DataFrame:
    """``(id_column, item_column, containment)`` for every item found in a document.

    Items or documents without words match nothing, and an item of fewer than five
    words matches only a document of just these words.  Repeated rows count once;
    rows without an id are left out.  No items or no documents give no rows.
    """
    # Different texts may share an id, so each is searched under a key of its own.
    items = materialize(
        benchmark.where(F.col(item_column).isNotNull())
        .select(F.col(item_column).alias("item"), F.array_distinct(shingles(F.col(item_text_column))).alias("shingles"))
        .where("size(shingles) > 0").withColumn("item", F.struct("item", F.xxhash64("shingles").alias("text")))
        .dropDuplicates(["item"]))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    signs = broadcast_if_small(materialize(min_hashes(items)))
    seen = texts.select("id", F.explode(shingles(F.col("text"))).alias("hash"))
    near = materialize(
        seen.join(signs, "hash").groupBy("id", "item", "needed").agg(F.countDistinct("hash").alias("found"))
        .where("found >= needed").select("id", "item"))
    whole = texts.join(broadcast_if_small(near), "id").select("id", "item", shingles(F.col("text")).alias("found"))
    share = F.size(F.array_intersect("found", "shingles")) / F.size("shingles")
    return (whole.join(items, "item").select("id", "item.item", share.alias("containment"))
            .where(F.col("containment") >= CONTAINMENT)
            .groupBy("id", "item").agg(F.max("containment").alias("containment"))
            .toDF(id_column, item_column, "containment"))
