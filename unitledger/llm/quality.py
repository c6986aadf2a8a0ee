"""Judge document quality by weak supervision.

Simple rules each vote for a document, against it, or abstain. Several look at the same
defect in different ways, which is what tells a sound rule from a mistaken one. How far each rule
is to be trusted is not set by hand: expectation-maximisation over the votes of
the whole corpus estimates how often each rule is right about good and bad documents,
and a document's verdict is its posterior probability of being good.

Two checks come first, decide alone, and leave the rules to judge the rest: fewer than ten words, or more than a
fifth of the words in repeated five-word windows.

NULL text is a text without words. Repeated rows get equal verdicts, and an empty
table gives an empty result.
"""

from __future__ import annotations

import math
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from unitledger.llm.rows import BLANKS

SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct", "n_upper", "n_doubled", "n_marked", "n_punctuation")
SYMBOL_BYTES = frozenset((SYMBOLS + "%@~^=").encode())
PUNCTUATION = string.punctuation.encode()


def repeated_words(words: list, window: int = 5) -> int:
    """Words that lie in a window found twice or more in the text."""
    if len(words) <= window:
        return 0
    grams = list(zip(*(words[i:] for i in range(window)), strict=False))
    if len(set(grams)) == len(grams):
        return 0
    found, covered, end = Counter(grams), 0, 0
    for start, gram in enumerate(grams):
        if found[gram] > 1:
            covered += start + window - max(start, end)
            end = start + window
    return covered


def measure(text: str | None) -> tuple[int, ...]:
    """The measures of one text, in the order of MEASURES."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(set(words)),
        sum(map(bytes.isupper, words)),
        sum(a == b for a, b in zip(words, words[1:], strict=False)),
        sum(w[-1] in SYMBOL_BYTES for w in words),
        len(raw) - len(raw.translate(None, PUNCTUATION)),
    )


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def text_measures(texts: pa.Array) -> pa.Array:
    table = np.array([measure(t.as_py()) for t in texts], dtype=np.int64).reshape(-1, len(MEASURES))
    return pa.StructArray.from_arrays([pa.array(column) for column in table.T], names=list(MEASURES))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rule_votes(m: str) -> dict[str, Column]:
    """One column per rule over the struct ``m`` of measures: 1 for, -1 against, 0 no opinion."""
    words, chars, lines = F.col(f"{m}.n_words"), F.col(f"{m}.word_chars"), F.col(f"{m}.n_lines")

    def parts(name: str, most_good: float, least_bad: float, whole: Column = words) -> Column:
        return _vote(F.col(f"{m}.{name}") <= whole * most_good, F.col(f"{m}.{name}") > whole * least_bad)

    return {
        "word_length": _vote(chars.between(words * 3, words * 9), (chars < words * 2) | (chars > words * 14)),
        "symbols": parts("n_symbols", 0.02, 0.15),
        "marked_words": parts("n_marked", 0.02, 0.15),
        "punctuation": parts("n_punctuation", 0.07, 0.1, chars),
        "repeated_lines": _vote((F.col(f"{m}.n_dup_lines") == 0) & (lines > 1), F.col(f"{m}.n_dup_lines") > lines * 0.3),
        "repeated_windows": parts("n_repeat_words", 0.02, 0.15),
        "capitals": parts("n_upper", 0.1, 0.4),
        "doubled_words": parts("n_doubled", 0.02, 0.1),
        "vocabulary": _vote((words >= 50) & (F.col(f"{m}.n_distinct") >= F.sqrt(words) * 3), (words >= 50) & (F.col(f"{m}.n_distinct") < F.sqrt(words) * 1.5)),
    }


def fit_rules(votes: np.ndarray, counts: np.ndarray, strength: float = 20.0, rounds: int = 200) -> tuple[float, np.ndarray]:
    """Estimate the share of good documents and how often each rule votes against bad and good ones.

    ``votes`` holds the distinct vote patterns and ``counts`` their documents. The
    second result is indexed [class bad/good, rule]; abstentions say nothing about
    the class. It starts from the guess that a document is bad if any rule votes
    against it. Pseudo-counts say that good documents seldom get such votes; they
    stand in for rules that never vote. No rule is taken to be right always.
    """
    against, favour = votes < 0, votes > 0
    belief = np.array([[0.3], [0.02]])
    posterior = np.where(against.any(1), 0.0, 1.0)
    for _ in range(rounds):
        weight = np.stack([(1 - posterior) * counts, posterior * counts])
        share = (weight[1].sum() + 0.85 * strength) / (counts.sum() + strength)
        rate = (weight @ against + belief * strength) / (weight @ (against | favour) + strength)
        rate = np.clip(rate, 0.002, 0.998)
        score = np.log(rate) @ against.T + np.log(1 - rate) @ favour.T
        new = 1 / (1 + np.exp(np.clip(score[0] - score[1] + np.log((1 - share) / share), -500, 500)))
        done, posterior = np.abs(new - posterior).max(initial=0) < 1e-6, new
        if done:
            break
    return share, rate


def judge(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Every document as ``row``, with ``measures``, ``base_failed``, ``p_good`` and ``kept``.

    The corpus is read twice: once to count vote patterns, of which there are at
    most 3 to the number of rules whatever the corpus holds, and once to judge.
    """
    measured = docs.select(F.struct("*").alias("row"), text_measures(F.col("text").cast("string")).alias("measures"))
    rules = rule_votes("measures")
    base_failed = (F.col("measures.n_words") < 10) | (F.col("measures.n_repeat_words") * 100 > F.col("measures.n_words") * 20)
    patterns = measured.where(~base_failed).select(*[vote.alias(name) for name, vote in rules.items()]).groupBy(*rules).count().collect()
    votes = np.array([p[:-1] for p in patterns], dtype=int).reshape(-1, len(rules))
    share, rate = fit_rules(votes, np.array([p[-1] for p in patterns], dtype=float))
    score = F.lit(float(np.log(share / (1 - share))))
    for bad, good, vote in zip(*rate.tolist(), rules.values(), strict=True):
        score = score + F.when(vote < 0, math.log(good / bad)).when(vote > 0, math.log((1 - good) / (1 - bad))).otherwise(0.0)
    return measured.select("row", "measures", base_failed.alias("base_failed"), (1 / (1 + F.exp(-score))).alias("p_good")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("p_good") >= threshold)
    )
