"""Draw the documents of a corpus that resemble a target text collection.

Each document gets an importance weight: how much likelier its words, and runs of words,
are in the target than in the corpus. Adding Gumbel noise to the logarithm of the weights
and taking the highest sums draws documents without replacement, in proportion to their
weights. The noise comes from a hash of the document's id, so reruns agree.

Features are hashed into buckets. Both collections are counted over all their texts, and
only the buckets' gains, a table of fixed size, go to the tasks. Texts are worked on by
Arrow: lower-cased, split and numbered by distinct word. Shifted next to each other, the
numbers form runs, of which only distinct ones are hashed.

NULL text has no words and weight 0, a NULL id draws like an empty one, repeated rows
have equal scores and ranks next to each other, and an empty table gives an empty result.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitledger.llm.arrow_text import pieces
from unitledger.llm.rows import settled

#: Everything in ASCII but digits and lower-case letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PLACES = 33  # bits of Spark's row numbers that count within a partition


def features(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, bucket) of all runs of one word, then of two, up to ``longest``."""
    split = pc.split_pattern_regex(pc.ascii_lower(texts), SEPARATORS)
    words = pc.list_flatten(split).dictionary_encode()
    spoken = words.dictionary.cast(pa.binary()).to_pylist()
    number, text = words.indices.to_numpy().astype(np.int64), pc.list_parent_indices(split).to_numpy()
    if b"" in spoken:  # before a leading and after a trailing separator
        real = number != spoken.index(b"")
        number, text = number[real], text[real]
    run, sums = number, np.fromiter(map(zlib.crc32, spoken), np.int64, len(spoken))
    yield text, (sums % buckets)[run]
    for length in range(2, longest + 1):
        pairs, run = np.unique(run[:-1] * len(spoken) + number[length - 1 :], return_inverse=True)
        sums = np.fromiter((zlib.crc32(b" " + spoken[p % len(spoken)], int(sums[p // len(spoken)])) for p in pairs.tolist()), np.int64, len(pairs))
        inside = text[: len(run)] == text[length - 1 :]
        yield text[: len(run)][inside], (sums % buckets)[run][inside]


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How often each bucket is met in the ``text`` column of a table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, piece in pieces(batch["text"]):
                for _, bucket in features(piece, longest, buckets):
                    met += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(met)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(met[used])], names=["bucket", "n"])

    found = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():  # a row for each bucket at most
        total[bucket] = n
    return total


def bucket_gains(docs: DataFrame, target: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """What a feature of each bucket adds to a document's weight, in thousandths of a natural logarithm."""
    s, t = (bucket_counts(x, longest, buckets) for x in (docs, target))
    own, wanted = int(s.sum()) + buckets, int(t.sum()) + buckets
    return np.array([math.floor(1000 * math.log((a + 1) * own / ((b + 1) * wanted))) for a, b in zip(t.tolist(), s.tolist(), strict=True)], np.int64)


def weights(text: Column, gains: np.ndarray, longest: int) -> Column:
    """struct(n_words, n_features, weight) of a text column."""

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weigh(texts: pa.Array) -> pa.Array:
        sums = np.zeros((3, len(texts)), np.int64)
        table = pa.array(gains)
        for at, piece in pieces(texts):
            for length, (of, bucket) in enumerate(features(piece, longest, len(gains))):
                ends = np.searchsorted(of, np.arange(len(piece) + 1))
                gained = np.append(0, np.cumsum(table.take(pa.array(bucket)).to_numpy()))
                own = sums[:, at : at + len(piece)]
                own[0] += np.diff(ends) * (length == 0)
                own[1] += np.diff(ends)
                own[2] += np.diff(gained[ends])
        return pa.StructArray.from_arrays([pa.array(x) for x in sums], names=["n_words", "n_features", "weight"])

    return weigh(text.cast("string"))


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, drawn from the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))


def scored(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Every document as ``row``, with ``n_words``, ``n_features``, ``weight`` and ``score``."""
    gains = bucket_gains(docs, target, longest, buckets)
    weighed = docs.select(F.struct("*").alias("row")).select("row", weights(F.col("row.text"), gains, longest).alias("w"))
    return weighed.select("row", "w.*", (F.col("w.weight") + noise(F.col("row.doc_id"), seed)).alias("score"))


def ranked(found: DataFrame, percent: int = 10, fewest: int = 20) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of scored documents.

    ``percent`` of the documents with at least ``fewest`` words are drawn and have a rank from 1.
    Spark sorts all of them at once; a document's rank is its place in its partition after
    all documents of the partitions before. Sorting reads its input twice, so it is stored first.
    """
    narrow = found.select("row.doc_id", "n_features", "weight", "score", (F.col("n_words") >= fewest).alias("fit")).withColumn("at", F.monotonically_increasing_id())
    order = (F.desc("fit"), F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("at"))
    placed = settled(settled(narrow).orderBy(*order).drop("at").withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", PLACES)
    parts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count_if("fit").alias("n_fit"))
    everything, before = Window.partitionBy(), Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.floor(F.sum("n_fit").over(everything) * percent / 100).alias("wanted"))
    rank = F.col("before") + F.col("place").bitwiseAND((1 << PLACES) - 1) + 1
    joined = placed.join(F.broadcast(parts), part == F.col("part"))  # a row for each partition
    return joined.select("doc_id", "n_features", "weight", "score", F.when(F.col("fit") & (rank <= F.col("wanted")), rank).alias("rank"))


def resampled(docs: DataFrame, target: DataFrame, percent: int = 10, fewest: int = 20, **settings) -> DataFrame:
    """The documents drawn, with all their columns. Rows that equal the last one drawn in score and id are all drawn."""
    found = scored(docs, target, **settings)
    last = ranked(found, percent, fewest).where("rank is not null").agg(F.max_by(F.struct("score", "doc_id"), "rank").alias("last")).first()["last"]
    if last is None:
        return docs.limit(0)
    tied = (F.col("score") == last.score) & (F.lit(last.doc_id).isNull() | (F.col("row.doc_id") <= F.lit(last.doc_id)))
    return found.where((F.col("n_words") >= fewest) & ((F.col("score") > last.score) | tied)).select("row.*")
