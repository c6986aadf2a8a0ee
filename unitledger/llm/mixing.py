"""Mix sources to target weights by repeating or dropping whole documents.

Words are counted per source, each source gets a target share of the mix, and
target divided by size is the source's repetition rate. A document is taken
``floor(rate)`` times, and once more with the rate's fraction as probability.
That draw hashes the document with a seed, so reruns agree.

NULL text counts no words, NULL is a source of its own, repeated rows are each
counted and draw alike, and an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitledger.llm.rows import settled, word_count

#: Up to so many sources, their targets go to all tasks and the documents stay where they are.
FEW_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words wanted from each source, from rows (source, source_size).

    Sources in code-point order, NULL last, take the weights in turn and split
    ``share`` times all words by them. A target stops at ``most`` times its
    source's size; what is left over goes to the others by weight, until none is
    above. Sources reach that limit in order of limit per weight, so one running
    sum over the sources finds the final level.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("wanted") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    weighed = (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))
        .withColumn("limit", F.col("source_size") * float(most))
        .withColumn("wanted", F.sum("source_size").over(everything) * float(share))
        .withColumn("full", F.col("limit") / F.col("weight") <= level)
    )
    left = F.col("wanted") - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return weighed.withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(left * F.col("weight") / open_weight)).select("source", "source_size", "target")


def copies(rate: Column, *identity: Column, seed: int) -> Column:
    """How often to take a document: the whole part of the rate, plus one draw for its fraction."""
    draw = F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(1 << 52)) / float(1 << 52)
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("long")


def plan_mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """Every document as ``row``, with its size, its source's size and target, and ``times`` to take it."""
    sized = docs.select(F.struct("*").alias("row"), F.col("source").alias("of"), word_count(F.col("text")).alias("size"))
    sizes = sized.groupBy(F.col("of").alias("source")).agg(F.sum("size").alias("source_size"))
    targets = settled(source_targets(sizes, weights, share, most))
    if targets.count() <= FEW_SOURCES:
        targets = F.broadcast(targets)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return (
        sized.join(targets, F.col("of").eqNullSafe(F.col("source")), "left")
        .withColumn("times", copies(rate, F.col("row.doc_id"), F.col("row.text"), seed=seed))
        .select("row", "size", "source_size", "target", "times")
    )


def mix(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: documents with all their columns, each as often as the plan takes it."""
    planned = plan_mix(docs, **settings).where("times > 0")
    return planned.select("row", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select("row.*")
