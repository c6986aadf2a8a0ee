"""Tell the language of texts from their subwords.

A text is the average of the embeddings of its subwords: all runs of two to four
characters within its words, word borders included, hashed into a fixed number of
buckets. A linear layer with softmax turns the average into probabilities. Both are
trained together by stochastic gradient descent on passages of a sample of the labelled
texts. Averaging is linear, so the trained model folds into one table, in which each
bucket votes for each language, and texts of any length are judged whole.

A part of the sample is set apart. On it, probabilities are calibrated, and the lowest
probability is found at which no more than a given share of the answers is wrong: less
certain answers are marked as not ``sure``.

The sample is the only part that does not grow with the corpus: ``per_language``
passages of up to ``PASSAGE`` characters, for each of the ``most_languages`` most common
labels.

NULL texts and texts without a letter are undetermined (``und``, score 0), as are all
texts if no labelled text has a letter. Repeated rows get equal answers, and an empty
table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
WORD = regex.compile(r"[\p{L}\p{M}]+")
BUCKETS, SIZE, LONGEST = 1 << 16, 16, 4
PASSAGE = 600
#: Characters of a long text that are read at once.
PIECE = 1_000_000


def subwords(text: str) -> np.ndarray:
    """Buckets of all subwords of a text; empty if it has no letter."""
    words = WORD.findall(text.lower())
    if not any(c.isalpha() for w in words for c in w):
        return np.empty(0, np.int64)
    letters = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32)
    border = letters == 32
    code, within, found = letters, np.ones(len(letters), bool), []
    for length in range(2, LONGEST + 1):
        code = code[:-1] * np.uint32(0x01000193) ^ letters[length - 1 :]
        within = within[:-1] if length == 2 else within[:-1] & ~border[length - 2 : -1]
        found.append((code * np.uint32(0x9E3779B1) >> np.uint32(16))[within])
    return np.concatenate(found).astype(np.int64)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class Model:
    """``votes[bucket]`` has a column for each language; answers under ``least_sure`` are not sure."""

    languages: list[str]
    votes: np.ndarray
    least_sure: float = 0.0

    def likely(self, text: str | None) -> np.ndarray | None:
        """The probability of each language; None if there is nothing to judge by."""
        total, n = np.zeros(len(self.languages)), 0
        for at in range(0, len(text or ""), PIECE):
            met = subwords(text[at : at + PIECE])
            total += self.votes[met].sum(axis=0, dtype=np.float64)
            n += len(met)
        return softmax(total / n) if n and len(total) else None

    def judge(self, text: str | None) -> tuple[str, float, bool]:
        p = self.likely(text)
        if p is None:
            return UNKNOWN, 0.0, False
        best = int(p.argmax())
        return self.languages[best], float(p[best]), bool(p[best] >= self.least_sure)


def descended(texts: list[np.ndarray], labels: np.ndarray, classes: int, epochs: int, rate: float, batch: int, rng: np.random.Generator) -> np.ndarray:
    """Votes of a model trained on texts given as subwords."""
    embeddings = rng.uniform(-1 / SIZE, 1 / SIZE, (BUCKETS, SIZE)).astype(np.float32)
    layer = np.zeros((SIZE, classes), np.float32)
    steps = [part for _ in range(epochs) for part in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // batch))]
    for done, part in enumerate(steps):
        step = rate * (1 - done / len(steps))
        lengths = np.array([len(texts[i]) for i in part])
        used, place = np.unique(np.concatenate([texts[i] for i in part]), return_inverse=True)
        share = np.bincount(np.repeat(np.arange(len(part)), lengths) * len(used) + place, minlength=len(part) * len(used))
        share = (share.reshape(len(part), -1) / lengths[:, None]).astype(np.float32)
        average = share @ embeddings[used]
        wrong = softmax(average @ layer) - np.eye(classes, dtype=np.float32)[labels[part]]
        embeddings[used] -= step * share.T @ (wrong @ layer.T)
        layer -= step / len(part) * average.T @ wrong
    return embeddings @ layer


def trained(passages: list[tuple[str, str]], most_wrong: float = 0.01, epochs: int = 5, rate: float = 4.0, batch: int = 32, seed: int = 7) -> Model:
    """A model from (language, passage) rows; answers wrong in more than ``most_wrong`` of cases are not sure."""
    known = [(language, met) for language, text in passages if len(met := subwords(text))]
    languages = sorted({language for language, _ in known})
    if not known:
        return Model([], np.zeros((BUCKETS, 0), np.float32))
    labels = np.array([languages.index(language) for language, _ in known])
    texts = [met for _, met in known]
    apart = np.arange(len(texts)) % 5 == 4
    learnt = np.flatnonzero(~apart)
    votes = descended([texts[i] for i in learnt], labels[learnt], len(languages), epochs, rate, batch, np.random.default_rng(seed))
    if not apart.any():
        return Model(languages, votes)
    said, truth = np.array([votes[texts[i]].mean(axis=0) for i in np.flatnonzero(apart)]), labels[apart]
    rows = np.arange(len(said))
    sharpness = min(np.geomspace(0.1, 20, 60), key=lambda x: -np.log(softmax(said * x)[rows, truth] + 1e-12).mean())
    p = softmax(said * sharpness)
    order = np.argsort(-p.max(axis=1), kind="stable")
    wrong = np.cumsum(p.argmax(axis=1)[order] != truth[order]) / (rows + 1)
    fine = np.flatnonzero(wrong <= most_wrong)
    return Model(languages, (votes * sharpness).astype(np.float32), float(p.max(axis=1)[order[fine[-1]]]) if len(fine) else 1.0)


def labelled_passages(docs: DataFrame, language: Column, learn: Column, per_language: int, most_languages: int, seed: int = 7) -> list[tuple[str, str]]:
    """About ``per_language`` (language, passage) rows of each language, from anywhere in the texts."""
    text = F.col("text").cast("string")
    open_ = docs.select(language.cast("string").alias("language"), text.alias("text"), F.xxhash64(F.lit(seed), "doc_id", text).alias("draw"), learn.alias("learn")).where("learn and language is not null and length(text) > 0")
    common = open_.groupBy("language").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "language").limit(most_languages)
    taken = open_.join(F.broadcast(common), "language").where(F.pmod("draw", F.lit(1 << 40)) / float(1 << 40) < per_language / F.col("n"))
    start = F.pmod(F.xxhash64("draw"), F.length("text")).cast("int") + 1
    drawn = taken.select("language", F.substring(F.col("text"), start, F.lit(PASSAGE)).alias("passage"), "draw").distinct()
    rows = drawn.orderBy("draw", "language").limit(2 * per_language * most_languages).collect()  # a bounded sample
    return [(r.language, r.passage) for r in rows]


def identified(docs: DataFrame, language: Column, learn: Column, per_language: int = 1500, most_languages: int = 200) -> DataFrame:
    """Every document as ``row``, with its ``language``, the probability ``score`` and whether that is ``sure``.

    ``language`` and ``learn`` tell the labels and which rows to learn from; answers depend on the texts alone.
    """
    model = trained(labelled_passages(docs, language, learn, per_language, most_languages))

    @F.arrow_udf("struct<language: string, score: double, sure: boolean>")
    def judge(texts: pa.Array) -> pa.Array:
        said = [model.judge(t.as_py()) for t in texts]
        kinds = (pa.string(), pa.float64(), pa.bool_())
        return pa.StructArray.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*said, strict=True), kinds, strict=True)] if said else [pa.array([], kind) for kind in kinds], names=["language", "score", "sure"])

    found = docs.select(F.struct("*").alias("row")).select("row", judge(F.col("row.text").cast("string")).alias("found"))
    return found.select("row", "found.*")
