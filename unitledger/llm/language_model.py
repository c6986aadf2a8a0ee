"""Score texts with a hierarchical Pitman-Yor language model trained on the corpus.

The next word depends on the word before. Each such context is a Chinese restaurant:
the words seen in it are customers, who sit at tables that serve their word. Each table
sends a customer to the restaurant above, which all contexts share and which knows how
often a word appears anywhere; that one rests on a uniform guess. So a word that is rare
in its context leans on all others.

Who sits where is sampled by Gibbs: turn by turn, the customers of a word leave a
restaurant and are seated again, given everybody else. Where everybody else sits matters
only through the number of tables per context and per word. So word pairs stay with the
texts they come from, and only those numbers are added up between turns. A pair that
occurs once always has one table and needs no sampling. Predictive probabilities are
averaged over the last turns.

Texts are kept as blocks of word numbers. A block and the rest of the corpus exchange
numbers as packed arrays, cut by the hash of the word or pair, so that no frequent word,
context or pair gathers more than one entry per block.

Words are runs without white space, lower-cased in A-Z; each text ends with an end
token, which is also the context of a first word, and NULL is an empty text. Words that
were never learnt share one small probability. Chance depends on the words alone, so
repeated rows get equal scores. An empty table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DoubleType, IntegerType, LongType, StructField, StructType

from unitledger.llm.rows import settled

END = b""
#: Words of text in one block; a longer text has a block of its own.
BLOCK = 5_000_000
#: Words of text for each part into which the exchanged numbers are cut.
PIECE = 2_000_000
#: Words or pairs that are scored at once.
AT_ONCE = 500_000
DISCOUNT, STRENGTH = 0.8, 1.0
#: Customers of one word in one restaurant that are seated by their exact distribution.
EXACT = 24
#: Arrays of equal length on their way to a part of all keys, or to a block.
NOTE = "of_block long, turn int, part int, size long, data array<binary>, totals array<long>"
NOTES = pa.schema([("of_block", pa.int64()), ("turn", pa.int32()), ("part", pa.int32()), ("size", pa.int64()), ("data", pa.list_(pa.binary())), ("totals", pa.list_(pa.int64()))])
#: Parts of notes that concern a block alone: its repeated word pairs, its words, the tables of its pairs.
PAIRS, WORDS, TABLES = -1, -2, -3


def packed(numbers: np.ndarray) -> bytes:
    """Numbers, compressed: their bytes of equal rank lie together."""
    return pa.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T).tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, size: int, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, width * size, "zstd", asbytes=True), np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def blocks_of(docs: DataFrame, learn: Column) -> DataFrame:
    """The texts as blocks of word numbers; ``words`` tells each number's word."""
    ids = docs.schema["doc_id"].dataType
    schema = StructType(
        [
            StructField("block", LongType()),
            StructField("doc_ids", ArrayType(ids)),
            StructField("learn", ArrayType(BooleanType())),
            StructField("sizes", ArrayType(IntegerType())),
            StructField("tokens", BinaryType()),
            StructField("words", ArrayType(LongType())),
        ]
    )

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block() -> pa.RecordBatch:
            nonlocal made
            made += 1
            keys = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64).view(np.int64)
            own = pa.concat_arrays(doc_ids)
            lists = [pa.ListArray.from_arrays(pa.array([0, len(a)], pa.int32()), a) for a in (own, pa.array(learnt, pa.bool_()), pa.array(map(len, texts), pa.int32()), pa.array(keys))]
            tokens = pa.array([packed(np.concatenate(texts))], pa.binary())
            return pa.RecordBatch.from_arrays([pa.array([(TaskContext.get().partitionId() << 32) + made]), *lists[:3], tokens, *lists[3:]], names=schema.names)

        made, size = 0, 0
        doc_ids: list[pa.Array] = []
        learnt: list[bool] = []
        texts: list[np.ndarray] = []
        words: defaultdict[bytes, int] = defaultdict()
        words.default_factory = words.__len__
        for batch in batches:
            for i, text in enumerate(batch["text"]):
                found = (text.as_py() or "").encode().lower().split()
                found.append(END)
                if size and size + len(found) > BLOCK:
                    yield block()
                    size = 0
                    for held in (doc_ids, learnt, texts, words):
                        held.clear()
                texts.append(np.fromiter(map(words.__getitem__, found), np.uint32, len(found)))
                doc_ids.append(batch["doc_id"].slice(i, 1))
                learnt.append(batch["learn"][i].as_py())
                size += len(found)
        if size:
            yield block()

    return settled(docs.select("doc_id", F.coalesce(learn, F.lit(False)).alias("learn"), F.col("text").cast("string").alias("text")).mapInArrow(number, schema))


def contexts(tokens: np.ndarray) -> np.ndarray:
    """The context of each token: the word before, and the end token at the start of a text."""
    return np.roll(tokens, 1)  # every text, so also the last one, ends with the end token


def mixed(keys: np.ndarray) -> np.ndarray:
    """Numbers of 64 bits that look random, equal ones for equal keys."""
    keys = keys.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        keys = (keys ^ keys >> np.uint64(shift)) * np.uint64(factor)
    return keys ^ keys >> np.uint64(31)


def luck(keys: np.ndarray, turn: int) -> np.ndarray:
    """A number from 0 to 1 for each key, another one in each turn."""
    return (mixed(keys + np.uint64(turn + 1)) >> np.uint64(11)) / 2.0**53


@dataclass
class Block:
    """Texts as word numbers, and their distinct word pairs in the order of their keys."""

    sizes: np.ndarray
    tokens: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    keys: np.ndarray
    n: np.ndarray

    @classmethod
    def read(cls, row: pa.Table | pa.RecordBatch) -> Block:
        sizes, words, learn = (pa.array(row[name][0].values).to_numpy(zero_copy_only=False) for name in ("sizes", "words", "learn"))
        tokens = unpacked(row["tokens"][0].as_py(), int(sizes.sum()), "<u4")
        found = tokens.astype(np.int64) << 32
        found |= contexts(tokens).astype(np.int64) << 1
        found |= np.repeat(learn, sizes)
        found.sort()
        start = np.flatnonzero(np.append(True, found[1:] >> 1 != found[:-1] >> 1))
        n = np.add.reduceat(found & 1, start)
        pairs = found[start] >> 1
        del found, start
        pairs = pairs >> 31 << 32 | pairs & 0x7FFFFFFF
        words = words.view(np.uint64)
        keys = mixed(words[pairs >> 32] + mixed(words[pairs & 0xFFFFFFFF]))
        order = np.argsort(keys)
        return cls(sizes, tokens, words, pairs[order], keys[order], n[order])


def note(block: int, turn: int, part: int, arrays: Iterable[np.ndarray], totals: Iterable[int] = ()) -> dict:
    """A row that holds arrays of equal length."""
    arrays = [np.asarray(a).astype(np.int64, copy=False) for a in arrays]
    return {"of_block": block, "turn": turn, "part": part, "size": len(arrays[0]), "data": [*map(packed, arrays)], "totals": [*map(int, totals)]}


def arrays_of(row: dict) -> list[np.ndarray]:
    return [unpacked(data, row["size"], "<i8") for data in row["data"]]


def notes_table(rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, NOTES)


def dealt(block: int, turn: int, parts: int, keys: np.ndarray, arrays: Iterable[np.ndarray]) -> Iterator[dict]:
    """Arrays in the order of sorted keys, cut into parts by key."""
    part = (keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    cuts = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
    for i in np.flatnonzero(np.diff(cuts)):
        here = slice(cuts[i], cuts[i + 1])
        yield note(block, turn, int(i), [a[here] for a in arrays])


def joined(rows: Iterable[dict]) -> list[np.ndarray]:
    """The arrays of successive parts."""
    return [np.concatenate(arrays) for arrays in zip(*map(arrays_of, sorted(rows, key=lambda row: row["part"])), strict=True)]


def one_more_table(most: int) -> np.ndarray:
    """At [n, t], how much more all ways weigh in which n customers sit at t + 1 tables than those at t."""
    ways, more = np.array([0.0, 1.0]), np.zeros((most + 1, most + 1))
    for n in range(2, most + 1):
        t = np.arange(n + 1)
        ways = np.append(0, ways) + np.maximum(n - 1 - DISCOUNT * t, 0) * np.append(ways, 0)
        more[n, 1:n] = ways[2:] / ways[1:-1]
    return more


def seated(customers: np.ndarray, to_above: np.ndarray, above: np.ndarray, luck: np.ndarray) -> np.ndarray:
    """Tables that the customers of a word take in a restaurant, given everybody else.

    ``to_above`` is the weight of the restaurant above before they come in, ``above`` the
    word's probability there. The first ``EXACT`` customers are seated by their exact
    joint distribution. The others of a large group come in parties, each of which opens
    the expected number of tables, given those still to come; the sum is rounded by luck.
    """
    tables = np.ones(len(customers), np.int64)
    first = np.minimum(customers, EXACT)
    order = np.argsort(first.astype(np.uint8), kind="stable")
    cuts = np.searchsorted(first[order], np.arange(EXACT + 2))
    for n in range(2, EXACT + 1):
        step = 1_000_000 // n
        for i in range(cuts[n], cuts[n + 1], step):
            at = order[i : min(cuts[n + 1], i + step)]
            weight, open_new = to_above[at], above[at] * (n / customers[at]) ** DISCOUNT
            up_to = np.ones((n, len(at)))
            last = up_to[0]
            for t in range(1, n):
                last = last * (weight + DISCOUNT * t) * open_new * ONE_MORE[n, t]
                np.add(up_to[t - 1], last, out=up_to[t])
            tables[at] += (up_to[:-1] < luck[at] * up_to[-1]).sum(axis=0)
    at = np.flatnonzero(customers > EXACT)
    size, sitting, taken = customers[at].astype(float), np.full(len(at), float(EXACT)), tables[at].astype(float)
    while (sitting < size).any():
        party = np.minimum(size - sitting, sitting // 10)
        opening = (to_above[at] + DISCOUNT * taken) * above[at] * ((sitting + party / 2) / size) ** DISCOUNT
        taken += party * opening / (opening + sitting + party / 2 - DISCOUNT * taken)
        sitting += party
    tables[at] = np.floor(taken + luck[at] * 2.0**20 % 1)  # further digits of the same luck
    return tables


ONE_MORE = one_more_table(EXACT)


@dataclass
class Shared:
    """What all words share: occurrences, tables of all contexts, tables of the restaurant above, and distinct words."""

    customers: int
    tables: int
    top_tables: int
    vocabulary: int

    @property
    def top_to_guess(self) -> float:
        return STRENGTH + DISCOUNT * self.top_tables

    @property
    def guess(self) -> float:
        return 1 / (self.vocabulary + 1)

    def anywhere(self, tables: np.ndarray, top_tables: np.ndarray) -> np.ndarray:
        """Probability above of words with so many tables in all contexts and above."""
        return (np.maximum(tables - DISCOUNT * top_tables, 0) + self.top_to_guess * self.guess) / (STRENGTH + self.tables)


def pair_counts(blocks: DataFrame, parts: int) -> DataFrame:
    """Notes to each block: how often its word pairs occur in all texts to learn from, and which of them it counts for all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            block = Block.read(row)
            for found in dealt(row["block"][0].as_py(), 0, parts, block.keys, [block.keys.view(np.int64), block.n]):
                yield from notes_table([found]).to_batches()

    def add(notes: pa.Table) -> pa.Table:
        rows, (keys, n), cuts = entries(notes)
        order, start, group = groups(keys)
        counted = np.zeros(len(keys), np.int64)
        counted[order[start]] = 1
        total = np.add.reduceat(n[order], start)[group]
        return notes_table([note(row["of_block"], 0, row["part"], [total[a:b], counted[a:b]]) for row, a, b in zip(rows, cuts, cuts[1:], strict=False)])

    return settled(blocks.select("block", "learn", "sizes", "tokens", "words").mapInArrow(count, NOTE).groupBy("part").applyInArrow(add, NOTE))


def entries(notes: pa.Table) -> tuple[list[dict], list[np.ndarray], np.ndarray]:
    """The notes of one part in the order of their blocks, their arrays joined, and where each note begins."""
    rows = sorted(notes.to_pylist(), key=lambda row: row["of_block"])
    arrays = [np.concatenate(a) for a in zip(*map(arrays_of, rows), strict=True)]
    return rows, arrays, np.cumsum([0, *(row["size"] for row in rows)])


def groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by key, where each key starts in it, and each entry's place among the distinct keys."""
    order = np.argsort(keys, kind="stable")
    new = np.append(True, keys[order[1:]] != keys[order[:-1]])
    group = np.empty(len(keys), np.int64)
    group[order] = np.cumsum(new) - 1
    return order, np.flatnonzero(new), group


def word_totals(words: DataFrame, sent: DataFrame, turn: int, shared: Shared | None) -> tuple[DataFrame, Shared]:
    """Notes to each block on its words (occurrences, tables as a context, tables in all contexts, tables above), and what all share."""

    def add(words: pa.Table, sent: pa.Table) -> pa.Table:
        rows, (keys, n), cuts = entries(words)
        order, start, group = groups(keys)
        n, tables, in_contexts = (np.add.reduceat(v[order], start) for v in (n, *entries(sent)[1]))
        top = np.minimum(in_contexts, 1)
        if shared:
            at = np.flatnonzero(in_contexts > 1)
            weight = np.full(len(at), shared.top_to_guess)
            top[at] = seated(in_contexts[at], weight, np.full(len(at), shared.guess), luck(keys[order[start[at]]].view(np.uint64), turn))
        totals = [(n.sum(), tables.sum(), top.sum(), (n > 0).sum())] + [()] * (len(rows) - 1)
        return notes_table([note(row["of_block"], turn, row["part"], [v[group[a:b]] for v in (n, tables, in_contexts, top)], t) for row, a, b, t in zip(rows, cuts, cuts[1:], totals, strict=False)])

    told = settled(words.groupBy("part").cogroup(sent.where("part >= 0").groupBy("part")).applyInArrow(add, NOTE))
    sums = told.where("size(totals) > 0").agg(*(F.sum(F.col("totals")[i]) for i in range(4))).first()
    return told, Shared(*(n or 0 for n in sums))


def first_seats(blocks: DataFrame, counts: DataFrame, parts: int) -> DataFrame:
    """Each block's repeated word pairs and words; for all parts, its words (turn -1) and their tables, one for each pair (turn 0)."""

    def seat(row: pa.Table, counts: pa.Table) -> pa.Table:
        block, name = Block.read(row), row["block"][0].as_py()
        n, counted = joined(counts.to_pylist())
        word, context = block.pairs >> 32, block.pairs & 0xFFFFFFFF
        size, own, many = len(block.words), (counted == 1) & (n > 0), n > 1
        occurrences = np.bincount(context, block.n, size)  # every word is followed by another or the end
        of_once = [np.bincount(side[own & ~many], minlength=size) for side in (context, word)]
        of_all = [np.bincount(side[own], minlength=size) for side in (context, word)]
        order = np.argsort(block.words)
        rank = np.empty(size, np.int64)
        rank[order] = np.arange(size)
        keys = block.words[order]
        many = np.flatnonzero(many)
        many = many[np.argsort(rank[word[many]] << 32 | rank[context[many]])]  # this order packs well
        held = [note(name, 0, PAIRS, [rank[word[many]], rank[context[many]], n[many], own[many]])]
        held.append(note(name, 0, WORDS, [keys.view(np.int64), *(v[order] for v in of_once)]))
        told = dealt(name, -1, parts, keys, [keys.view(np.int64), occurrences[order]])
        return notes_table([*held, *told, *dealt(name, 0, parts, keys, [v[order] for v in of_all])])

    return settled(blocks.select("block", "learn", "sizes", "tokens", "words").groupBy("block").cogroup(counts.groupBy("of_block")).applyInArrow(seat, NOTE))


def next_seats(held: DataFrame, told: DataFrame, turn: int, shared: Shared, parts: int) -> DataFrame:
    """Seat the customers of all repeated word pairs again: the tables of each pair, and the new totals of the words."""

    def seat(held: pa.Table, told: pa.Table) -> pa.Table:
        name, rows = held["of_block"][0].as_py(), told.to_pylist()
        (keys, *of_once), (word, context, n, own) = map(arrays_of, sorted(held.to_pylist(), key=lambda row: row["part"]))
        _, tables, in_contexts, top = joined(row for row in rows if row["part"] >= 0)
        before = next((arrays_of(row)[0] for row in rows if row["part"] == TABLES), np.ones_like(n))
        keys = keys.view(np.uint64)
        others = in_contexts[word] - before
        above = shared.anywhere(others, np.where(others > 0, top[word], 0))
        now = seated(n, STRENGTH + DISCOUNT * (tables[context] - before), above, luck(keys[word] + mixed(keys[context]), turn))
        size = len(keys)
        new = [once + np.bincount(side, now * own, size).astype(np.int64) for once, side in zip(of_once, (context, word), strict=True)]
        return notes_table([note(name, turn, TABLES, [now]), *dealt(name, turn, parts, keys, new)])

    return settled(held.groupBy("of_block").cogroup(told.groupBy("of_block")).applyInArrow(seat, NOTE))


def in_place(notes: DataFrame, key: str) -> DataFrame:
    """Notes that stay where they are grouped by ``key``, so that they move once and not in each turn."""
    return notes.repartition(int(notes.sparkSession.conf.get("spark.sql.shuffle.partitions")), key).persist(StorageLevel.DISK_ONLY)


def scores(docs: DataFrame, learn: Column, turns: int = 4, kept: int = 2) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every text.

    ``learn`` says which texts the model learns from. ``score`` is the model's log10
    probability of the text, averaged over the last ``kept`` of ``turns`` turns of
    sampling; ``base_score`` is that of smoothed word frequencies.
    """
    blocks = blocks_of(docs, learn)
    parts = 1 + (blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0) // PIECE
    counts = pair_counts(blocks, parts)
    start = first_seats(blocks, counts, parts)
    held, words = in_place(start.where("part < 0"), "of_block"), in_place(start.where("turn < 0"), "part")
    told, shared = word_totals(words, start.where("turn = 0"), 0, None)
    known, all_shared, tables = counts, {}, start.limit(0)
    for turn in range(1, turns + 1):
        seats = next_seats(held, told.unionByName(tables), turn, shared, parts)
        tables = seats.where(F.col("part") == TABLES)
        told, shared = word_totals(words, seats, turn, shared)
        if turn > turns - kept:
            all_shared[turn] = shared
            known = known.unionByName(told).unionByName(tables)
    held.unpersist()
    words.unpersist()
    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType), *[StructField(n, LongType()) for n in ("n_tokens", "n_known", "train_tokens")], *[StructField(n, DoubleType()) for n in ("base_score", "score")]])

    def score(row: pa.Table, known: pa.Table) -> pa.Table:
        block, rows = Block.read(row), known.to_pylist()
        sizes, tokens, by_pair = block.sizes, block.tokens, np.argsort(block.pairs)
        pairs, n = block.pairs[by_pair], joined(r for r in rows if r["turn"] == 0)[0][by_pair]
        order = np.argsort(block.words)
        del block, by_pair
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        many = np.flatnonzero(n > 1)
        many = many[np.argsort(rank[pairs[many] >> 32] << 32 | rank[pairs[many] & 0xFFFFFFFF])]
        chance, taken = np.zeros(len(pairs)), np.minimum(n, 1)
        for turn, shared in all_shared.items():
            occurrences, tables, in_contexts, top = (v[rank] for v in joined(r for r in rows if r["turn"] == turn and r["part"] >= 0))
            taken[many] = next(arrays_of(r)[0] for r in rows if r["turn"] == turn and r["part"] == TABLES)
            to_above, above = STRENGTH + DISCOUNT * tables, shared.anywhere(in_contexts, top)
            for at in (slice(i, i + AT_ONCE) for i in range(0, len(pairs), AT_ONCE)):
                word, context = pairs[at] >> 32, pairs[at] & 0xFFFFFFFF
                chance[at] += (n[at] - DISCOUNT * taken[at] + to_above[context] * above[word]) / (STRENGTH + occurrences[context])
        del n, many, taken, rows
        logs = np.log10(chance / len(all_shared), out=chance)
        base = np.log10((occurrences + 0.5) / (shared.customers + 0.5 * (shared.vocabulary + 1)))
        before, score = contexts(tokens), np.empty(len(tokens))
        for at in (slice(i, i + AT_ONCE) for i in range(0, len(tokens), AT_ONCE)):
            pair = tokens[at].astype(np.int64) << 32 | before[at]
            order = np.argsort(pair)
            score[at][order] = logs[np.searchsorted(pairs, pair[order])]  # sorted, they are found much faster
        starts = np.cumsum(sizes) - sizes
        sums = [np.add.reduceat(of_word[tokens], starts) for of_word in ((occurrences > 0).astype(np.int64), base)]
        columns = [sizes.astype(np.int64), sums[0], np.full(len(starts), shared.customers), sums[1], np.add.reduceat(score, starts)]
        return pa.Table.from_arrays([row["doc_ids"].combine_chunks().flatten(), *map(pa.array, columns)], names=schema.names)

    return blocks.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(score, schema)
