"""Near-duplicate documents by SimHash, searched with chains of segments.

A document's fingerprint holds, per bit, the majority over the hashes of its
shingles. Two documents are linked if their fingerprints differ in few bits.

To find those pairs, a fingerprint of 64 bits is cut into one segment more than
the allowed difference d, arranged in a ring. If two fingerprints differ in at
most d bits, there is a segment from which every chain of k consecutive segments
differs in at most ``k * d / segments`` bits. A chain thus starts with an equal
segment, which is the key that Spark deals by, and grows segment by segment; the
whole difference is counted only for pairs that keep within every budget.

Equal fingerprints are searched once, whatever their number, and a task returns
links that span its groups, never all pairs of them.

NULL and blank texts have fingerprint zero and are linked like any other; a NULL
id stays NULL and belongs to its component; repeated rows stay; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.llm.rows import settled

BITS = 64
PAIRS_AT_ONCE = 2_000_000


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """Majority bits over the XXH64 of all shingles of a text, lower-cased in A-Z."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a : b - 1], seed) for a, b in zip(starts, ends[min(shingle, len(words)) - 1 :], strict=False)], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, text_key, fingerprint) of every document, stored: the texts are read once."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], dtype=np.uint64).view(np.int64))

    text = F.col("text").cast("string")
    return settled(docs.select("doc_id", F.xxhash64(text).alias("text_key"), fingerprints(text).alias("fingerprint")))


def _widths(segments: int) -> list[int]:
    return [BITS // segments + (i < BITS % segments) for i in range(segments)]


def _joined(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the groups of a[i] and b[i] for all i; roots[i] is the smallest member known."""
    while len(a):
        a, b = roots[a], roots[b]
        open_ = a != b
        a, b = np.minimum(a[open_], b[open_]), np.maximum(a[open_], b[open_])
        np.minimum.at(roots, b, a)
        while (jumped := roots[roots]).tobytes() != roots.tobytes():
            roots[:] = jumped


def chain_links(prints: np.ndarray, widths: list[int], most: int) -> np.ndarray:
    """Root index of each fingerprint among sorted, rotated fingerprints, for chains that start at their top."""
    roots = np.arange(len(prints))
    reach = np.cumsum(widths)
    budgets = [(k + 1) * most // len(widths) for k in range(len(widths))]
    heads = prints >> np.uint64(BITS - reach[min(1, len(widths) - 1)])
    flips = [0] + [1 << i for i in range(widths[1])] * (budgets[1] > 0) if len(widths) > 1 else [0]
    for flip in flips:
        wanted = heads ^ np.uint64(flip)
        first = np.searchsorted(heads, wanted, "left")
        last = np.searchsorted(heads, wanted, "right")
        first = np.maximum(first, np.arange(len(prints)) + 1)  # each pair once
        counts = np.maximum(last - first, 0)
        ends = np.cumsum(counts)
        at = 0
        while at < len(prints):
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, "right")))
            n = counts[at:to]
            a = np.repeat(np.arange(at, to), n)
            b = np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[at:to], n)
            apart = roots[a] != roots[b]
            a, b = a[apart], b[apart]
            for k in range(2, len(widths)):
                near = np.bitwise_count((prints[a] ^ prints[b]) >> np.uint64(BITS - reach[k])) <= budgets[k]
                a, b = a[near], b[near]
            _joined(roots, a, b)
            at = to
    return roots


def near_links(prints: DataFrame, most: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints differing in at most ``most`` bits."""
    widths = _widths(most + 1)
    starts = [0, *np.cumsum(widths)[:-1].tolist()]

    def turned(by: int):
        value = F.col("fingerprint")
        return value if by == 0 else F.shiftleft(value, by).bitwiseOR(F.shiftrightunsigned(value, BITS - by))

    chains = F.explode(F.array(*[F.struct(F.lit(i).alias("chain"), turned(s).alias("turned")) for i, s in enumerate(starts)]))
    dealt = prints.select(chains.alias("c")).select("c.*")
    top = F.when(F.lit(False), F.lit(0).cast("long"))
    for i, width in enumerate(widths):
        top = top.when(F.col("chain") == i, F.shiftrightunsigned("turned", BITS - width))
    dealt = dealt.repartition("chain", top.alias("top"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b["chain"].to_numpy(), b["turned"].to_numpy().view(np.uint64)) for b in batches]
        if not held:
            return
        chain, value = (np.concatenate(x) for x in zip(*held, strict=True))
        for i, start in enumerate(starts):
            own = np.sort(value[chain == i])
            roots = chain_links(own, widths[i:] + widths[:i], most)
            linked = roots != np.arange(len(own))
            back = own if start == 0 else (own >> np.uint64(start)) | (own << np.uint64(BITS - start))
            yield pa.RecordBatch.from_arrays([pa.array(back[linked].view(np.int64)), pa.array(back[roots[linked]].view(np.int64))], names=["a", "b"])

    return dealt.mapInArrow(search, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links, root being the smallest node of its component.

    Links are turned into stars round by round: every node hands its larger, then
    its smaller neighbours to its smallest one, until nothing changes. The rounds
    grow with the logarithm of the longest chain of links.
    """

    def ordered(df: DataFrame) -> DataFrame:
        return df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()

    def state(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()

    stars, before = settled(ordered(links)), None
    while (now := state(stars)) != before:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy(F.col("a").alias("hub")).agg(F.least(F.min("b"), F.col("hub")).alias("to"))
        large = ordered(both.join(least, F.col("a") == F.col("hub")).where("b > a").select(F.col("b").alias("a"), F.col("to").alias("b")))
        least = large.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("to"))
        small = large.join(least, F.col("a") == F.col("hub")).select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("to").alias("b")), F.struct("a", F.col("to").alias("b")))).alias("l"))
        stars, before = settled(ordered(small.select("l.*"))), now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = 4, most: int = 4) -> DataFrame:
    """(doc_id, text_key, fingerprint, component, component_id) of every document.

    ``component`` is the smallest fingerprint that links reach, ``component_id`` the
    smallest document id.
    """
    marked = with_fingerprints(docs, shingle)
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    roots = connected(near_links(distinct, most))
    of = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("component"))
    ids = of.groupBy("component").agg(F.min("least_id").alias("component_id"))
    return marked.join(of.join(ids, "component").select("fingerprint", "component", "component_id"), "fingerprint").select("doc_id", "text_key", "fingerprint", "component", "component_id")


def keep_one(docs: DataFrame, shingle: int = 4, most: int = 4) -> DataFrame:
    """One document of each component, with all its columns: the one with the smallest id, then text key."""
    found = near_duplicates(docs, shingle, most)
    first = found.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first"))
    chosen = first.select(F.col("first.doc_id").alias("chosen_id"), F.col("first.text_key").alias("chosen_key"))
    packed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64(F.col("text").cast("string")).alias("key"))
    kept = packed.join(chosen, F.col("id").eqNullSafe(F.col("chosen_id")) & (F.col("key") == F.col("chosen_key")))
    return kept.groupBy("id", "key").agg(F.first("row").alias("row")).select("row.*")
