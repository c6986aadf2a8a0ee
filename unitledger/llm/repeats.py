"""Find every byte that lies in a long string which also starts elsewhere in the corpus.

A suffix array of the whole corpus would answer this, but its order is needed only
where strings repeat. So no suffixes are sorted: strings of the wanted length are compared
by identifiers of their content, and only at chosen places:

1. Strings are known by identifiers. Those of double length are made from pairs of
   identifiers at an offset, again and again.
2. Of all strings of the wanted length, those next to each other mostly share their
   smallest q-gram. That gram is their bucket, wherever the text occurs, so one entry
   stands for a whole stretch of start positions.
3. A bucket with one entry repeats nothing. Entries whose whole stretch is equal repeat
   completely. Only buckets with different stretches are opened: one entry of each
   kind is compared start by start, by the identifiers at those offsets.

Buckets with very many kinds are compared by a distributed count instead of in one
task. Texts are taken as UTF-8 bytes; no string crosses documents, copies and other
places of the same document count as elsewhere, and overlaps count. NULL is empty,
repeated rows are documents of their own, and an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from unitledger.llm.rows import settled

GRAM = 64
#: Bytes of text, and of entries, that are worked on at once.
PIECE = 1 << 20
#: Buckets with more kinds of entries than this are compared by a distributed count.
LARGE = 5_000
ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * ODD[1]
    x = (x ^ (x >> np.uint64(27))) * ODD[2]
    return x ^ (x >> np.uint64(31))


def identifiers(data: np.ndarray, size: int, known: tuple[np.ndarray, int] | None = None) -> np.ndarray:
    """Identifiers of all strings of ``size`` bytes, a power of two, from those of half the size."""
    ids, have = known or (_mixed((data.astype(np.uint64) + np.uint64(1)) * ODD[0]), 1)
    while have < size:
        ids = _mixed(ids[:-have] * ODD[0] + ids[have:])
        have *= 2
    return ids


def spanning(ids: np.ndarray, size: int, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Identifiers of strings of one to four times ``size`` bytes, from those of the parts that cover them."""
    found = ids[start] + np.asarray(length, np.uint64)
    for part in range(1, 4):
        found = found * ODD[0] + ids[start + np.minimum(part * size, length - size)]
    return _mixed(found)


def _half(length: int) -> int:
    """The largest power of two within a length."""
    return 1 << (length.bit_length() - 1)


def entries(data: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Stretches of start positions that share their smallest gram: first start, end of the last string, gram's place, identifiers."""
    found: list[list[np.ndarray]] = []
    for begin in range(0, len(data) - length + 1, PIECE):
        piece = data[begin : begin + PIECE + length - 1]
        gram = min(GRAM, _half(length) // 4)
        grams = identifiers(piece, gram)
        whole = identifiers(piece, _half(length), (grams, gram))
        # The smallest gram of each string, the last one if equal: compare the upper half, then the place.
        least = (grams >> np.uint64(32) << np.uint64(32)) | (np.uint64(0xFFFFFFFF) - np.arange(len(grams), dtype=np.uint64))
        width, have = length - gram + 1, 1
        while have * 2 <= width:
            least = np.minimum(least[:-have], least[have:])
            have *= 2
        least = np.minimum(least[: len(piece) - length + 1], least[width - have :])
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        stop = np.append(first[1:], len(least)) + length - 1
        place = (np.uint64(0xFFFFFFFF) - (least[first] & np.uint64(0xFFFFFFFF))).astype(np.int64)
        found.append([first + begin, stop + begin, place + begin, grams[place], spanning(whole, _half(length), first, stop - first)])
    parts = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 5
    return dict(zip(("first", "stop", "place", "gram", "stretch"), parts, strict=True))


def removed(text: bytes | None, spans: list[dict] | None) -> tuple[int, int, str]:
    """Removed bytes, their runs, and a checksum of what is left."""
    text, runs = text or b"", []
    for first, stop in sorted((s["first"], s["stop"]) for s in spans or ()):
        if runs and first <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], stop)
        else:
            runs.append([first, stop])
    rest, at = hashlib.sha256(), 0
    for first, stop in runs:
        rest.update(text[at:first])
        at = stop
    rest.update(text[at:])
    return sum(stop - first for first, stop in runs), len(runs), rest.hexdigest()


@F.arrow_udf(StructType([StructField("n_removed", LongType()), StructField("n_spans", LongType()), StructField("kept_sha256", StringType())]))
def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    columns = zip(*(removed(t.as_py(), s.as_py()) for t, s in zip(texts, spans, strict=True)), strict=True)
    return pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)], names=["n_removed", "n_spans", "kept_sha256"])


def _bytes(value: pa.Scalar) -> np.ndarray:
    buffer = value.as_buffer()
    return np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)


def _column(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values)


def all_entries(texts: DataFrame, length: int) -> DataFrame:
    """(doc_key, first, stop, gram, stretch) of all texts."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch["doc_key"].to_pylist(), batch["text"], strict=True):
                if len(data := _bytes(text)) >= length:
                    found = entries(data, length)
                    columns = [_column(found[name]) for name in ("first", "stop", "gram", "stretch")]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found["first"]), key)), *columns], names=["doc_key", "first", "stop", "gram", "stretch"])

    return texts.select("doc_key", "text").mapInArrow(find, "doc_key long, first long, stop long, gram long, stretch long").select(
        "doc_key", F.col("first").cast("int").alias("first"), F.col("stop").cast("int").alias("stop"), "gram", "stretch"
    )


def _windows(batch: pa.RecordBatch | pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For stored stretches: the row and the offset of every string in them, and its identifier."""
    sizes = np.array([len(x.as_buffer()) for x in batch["bytes"]], np.int64)
    data = np.frombuffer(b"".join(x.as_py() for x in batch["bytes"]), np.uint8)
    counts = sizes - length + 1
    row = np.repeat(np.arange(len(sizes)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    start = np.repeat(np.cumsum(sizes) - sizes, counts) + offset
    return row, offset, spanning(identifiers(data, _half(length)), _half(length), start, length)


def refined(open_texts: DataFrame, length: int, large: int) -> DataFrame:
    """(doc_key, first, stop) of repeated strings in the entries to compare, from rows (doc_key, text, entry)."""
    stretch = F.substring("text", F.col("entry.first") + 1, F.col("entry.stop") - F.col("entry.first"))
    stored = open_texts.select("doc_key", F.col("entry.first").alias("first"), F.col("entry.gram").alias("gram"), F.col("entry.kinds").alias("kinds"), stretch.alias("bytes"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def buckets() -> Iterator[pa.Table]:
            """Whole buckets, some at a time."""
            held: list[pa.RecordBatch] = []
            for batch in batches:
                gram = batch["gram"].to_numpy()
                ends = np.flatnonzero(gram[1:] != gram[:-1]) + 1
                if held and len(gram) and held[-1]["gram"][-1].as_py() != gram[0]:
                    ends = np.append(0, ends)
                at = 0
                for end in ends:
                    if sum(b.nbytes for b in held) + batch.slice(at, end - at).nbytes >= PIECE:
                        yield pa.Table.from_batches([*held, batch.slice(at, end - at)])
                        held, at = [], end
                held.append(batch.slice(at))
            if held:
                yield pa.Table.from_batches(held)

        for table in buckets():
            if not len(table):
                continue
            row, offset, ids = _windows(table, length)
            order = np.argsort(ids)
            same = ids[order][1:] == ids[order][:-1]
            again = np.zeros(len(ids), bool)
            again[order[1:][same]] = again[order[:-1][same]] = True
            row, offset = row[again], offset[again]
            # All strings of a stretch overlap in its gram: the first and the last span what repeats.
            rows, start = np.unique(row, return_index=True)
            end = np.append(start[1:], len(row))[: len(rows)] - 1
            first = table["first"].to_numpy()[rows]
            yield pa.RecordBatch.from_arrays([pa.array(table["doc_key"].to_numpy()[rows]), pa.array(first + offset[start], pa.int32()), pa.array(first + offset[end] + length, pa.int32())], names=["doc_key", "first", "stop"])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, len(batch), 1000)):
                row, offset, ids = _windows(part, length)
                yield pa.RecordBatch.from_arrays([_column(ids), pa.array(part["doc_key"].to_numpy()[row]), pa.array(part["first"].to_numpy()[row] + offset, pa.int32())], names=["id", "doc_key", "first"])

    small = stored.where(F.col("kinds") <= large).repartition("gram").sortWithinPartitions("gram").select("doc_key", "first", "gram", "bytes")
    single = stored.where(F.col("kinds") > large).select("doc_key", "first", "bytes").mapInArrow(spread, "id long, doc_key long, first int")
    again = single.groupBy("id").count().where("count > 1").select("id")
    counted = single.join(again, "id").select("doc_key", "first", (F.col("first") + length).cast("int").alias("stop"))
    return small.mapInArrow(compare, "doc_key long, first int, stop int").unionByName(counted)


def repeated_strings(docs: DataFrame, length: int = 400, large: int = LARGE) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of every document once all strings of ``length`` bytes that repeat are removed."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select("doc_id", F.xxhash64("doc_id", text).alias("doc_key"), text.cast("binary").alias("text"))
    found = settled(all_entries(texts, length))
    kinds = settled(found.groupBy("gram", "stretch").agg(F.count("*").alias("n"), F.min(F.struct("doc_key", "first")).alias("sample")))
    mixed = kinds.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1")
    marked = kinds.join(mixed, "gram", "left").where("n > 1 or kinds is not null")
    compared: Column = F.col("kinds").isNotNull() & (F.col("sample") == F.struct("doc_key", "first"))
    entry = F.struct("first", "stop", (F.col("n") > 1).alias("copied"), F.when(compared, F.col("kinds")).alias("kinds"), F.when(compared, F.col("gram")).alias("gram"))
    by_doc = found.join(marked, ["gram", "stretch"]).select("doc_key", entry.alias("entry")).where("entry.copied or entry.kinds is not null").groupBy("doc_key").agg(F.collect_list("entry").alias("entries"))

    copied = F.transform(F.filter("entries", lambda e: e.copied), lambda e: F.struct(e.first.alias("first"), e.stop.alias("stop")))
    is_open = F.coalesce(F.exists("entries", lambda e: e.kinds.isNotNull()), F.lit(False))
    ready = texts.join(by_doc, "doc_key", "left").select("doc_id", "doc_key", F.octet_length("text").cast("long").alias("n_bytes"), "text", "entries", copied.alias("copied"), is_open.alias("open"))
    # Most documents are finished here; only the others keep their text.
    seen = settled(ready.select("doc_id", "doc_key", "n_bytes", "entries", "copied", "open", F.when(F.col("open"), F.col("text")).alias("text"), without_spans(F.when(~F.col("open"), F.col("text")), F.when(~F.col("open"), F.col("copied"))).alias("done")))
    left = seen.where("open")
    compare = left.select("doc_key", "text", F.explode(F.filter("entries", lambda e: e.kinds.isNotNull())).alias("entry"))
    spans = refined(compare, length, large).groupBy("doc_key").agg(F.collect_set(F.struct("first", "stop")).alias("spans"))
    cut = left.join(spans, "doc_key", "left").select("doc_id", "n_bytes", without_spans(F.col("text"), F.concat(F.coalesce("copied", F.array()), F.coalesce("spans", F.array()))).alias("done"))
    return seen.where("not open").select("doc_id", "n_bytes", "done").unionByName(cut).select("doc_id", "n_bytes", "done.*")
