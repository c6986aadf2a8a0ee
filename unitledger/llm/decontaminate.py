"""Find benchmark items inside documents: containment search by MinHash, then an exact check.

A document contains an item if it holds at least the given share of the item's
distinct word shingles. A document may be thousands of times longer than an item,
so the likeness of the whole sets says nothing; what counts is how many of the
item's shingles may be missing. Items are therefore partitioned by size: an item
of n shingles of which m must be found gets a MinHash sketch of its n - m + 1
smallest hashes. Any document that holds m of the n shares one of those, so the
sketches miss nothing, and few documents share one by chance. Those are then
compared shingle by shingle.

Words are runs of letters and digits in lower case; punctuation does not count. A
text shorter than a shingle is a single shingle, so very short items match only
documents that say just the same. Items without words match nothing. NULL texts
are empty, NULL ids are kept, repeated rows give one result, and empty tables give
an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shingle_hashes(text: Column, length: int) -> Column:
    """Distinct hashes of all runs of ``length`` words, as an array."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def all_runs(h: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(h) - length), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(length)]))
        return F.when(F.size(h) >= length, runs).when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<long>"))

    # A one-element array carries the hashes, so that they are computed once for all their uses.
    return F.array_distinct(F.get(F.transform(F.array(hashes), all_runs), 0))


def sketches(items: DataFrame, length: int, containment: float) -> DataFrame:
    """(item_id, item_key, shingles, needed, sketch): how many shingles a document must hold, and the item's MinHash sketch."""
    cut = items.select("item_id", F.xxhash64("text").alias("item_key"), shingle_hashes(F.col("text"), length).alias("shingles")).where(F.size("shingles") > 0)
    needed = F.ceil(F.size("shingles") * containment - 1e-9).cast("int")
    return (
        cut.dropDuplicates(["item_id", "item_key"])
        .withColumn("needed", needed)
        .withColumn("sketch", F.slice(F.array_sort("shingles"), F.lit(1), F.size("shingles") - F.col("needed") + 1))
    )


def contained_items(docs: DataFrame, items: DataFrame, length: int = 5, containment: float = 0.8) -> DataFrame:
    """(doc_id, text_key, item_id, n_shingles, n_found, containment) of every item found in a document."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    sketched = sketches(items, length, containment)
    marks = sketched.select("item_id", "item_key", F.explode("sketch").alias("shingle"))
    hashes = texts.select("doc_id", "text_key", F.explode(shingle_hashes(F.col("text"), length)).alias("shingle"))
    candidates = hashes.join(marks, "shingle").groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("item_id", "item_key")).alias("items"))
    wanted = candidates.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "items")
    held = (
        texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
        .select("doc_id", "text_key", shingle_hashes(F.col("text"), length).alias("held"), F.explode("items").alias("item"))
        .select("doc_id", "text_key", "held", F.col("item.item_id").alias("of_item"), F.col("item.item_key").alias("of_key"))
    )
    found = F.size(F.array_intersect("held", "shingles"))
    return (
        held.join(sketched, F.col("of_item").eqNullSafe(F.col("item_id")) & (F.col("of_key") == F.col("item_key")))
        .select("doc_id", "text_key", "item_id", F.size("shingles").alias("n_shingles"), found.alias("n_found"), "needed")
        .where("n_found >= needed")
        .select("doc_id", "text_key", "item_id", "n_shingles", "n_found", (F.col("n_found") / F.col("n_shingles")).alias("containment"))
        .distinct()
    )


def decontaminated(docs: DataFrame, items: DataFrame, length: int = 5, containment: float = 0.8) -> DataFrame:
    """The documents, with all their columns, that contain no item."""
    dirty = contained_items(docs, items, length, containment).select(F.col("doc_id").alias("dirty_id"), F.col("text_key").alias("dirty_key")).distinct()
    packed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    return packed.join(dirty, F.col("id").eqNullSafe(F.col("dirty_id")) & (F.col("key") == F.col("dirty_key")), "left_anti").select("row.*")
