"""Importance resampling against a plain version. All texts are made up; some are odd on purpose."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from unitledger.llm import resampling

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def runs(text, longest, buckets):
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plainly(rows, target, longest, buckets, percent, fewest):
    found = [(doc_id, *runs(text, longest, buckets)) for doc_id, text in rows]
    own, wanted = (Counter(b for _, x in group for b in x) for group in ([f[1:] for f in found], [runs(t, longest, buckets) for t in target]))
    s, t = sum(own.values()) + buckets, sum(wanted.values()) + buckets
    out = []
    for doc_id, n_words, met in found:
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((own[b] + 1) * t))) for b in met)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append((n_words >= fewest, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), doc_id, len(met), weight))
    out.sort(key=lambda x: (not x[0], -x[1], x[2] is None, x[2]))
    drawn = sum(x[0] for x in out) * percent // 100
    return [(doc_id, n, weight, score, i + 1 if i < drawn else None) for i, (_, score, doc_id, n, weight) in enumerate(out)]


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (1, 50), (3, 500)])
def test_ranks_equal_plain_version(spark, longest, buckets):
    r = random.Random(longest)
    say = lambda words: " ".join(r.choice(words) + r.choice(["", ".", "-", "É", "7"]) for _ in range(r.randrange(60)))
    rows = [(i, say(["Red", "blue", "ÄRGER", "x1"] if i % 3 else ["apple", "pear", "plum"])) for i in range(200)]
    rows += [(500, None), (501, ""), (502, "!?"), (None, "red " * 30), (3, rows[3][1]), (3, rows[3][1])]
    target = ["Apple pear", "plum, plum; apple", None, ""]
    docs = spark.createDataFrame([(*x, "clash", 1) for x in rows], "doc_id long, text string, row string, score long")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.scored(docs, wanted, longest, buckets)
    got = [tuple(x) for x in resampling.ranked(found, 30, 10).collect()]
    want = plainly(rows, target, longest, buckets, 30, 10)
    assert sorted(got, key=repr) == sorted(want, key=repr)
    kept = resampling.resampled(docs, wanted, 30, 10, longest=longest, buckets=buckets)
    assert kept.columns == docs.columns and {x.doc_id for x in kept.collect()} == {x[0] for x in want if x[4]}
    assert resampling.ranked(resampling.scored(docs.limit(0), wanted)).count() == 0
    assert resampling.resampled(docs.limit(0), wanted).count() == 0
    assert resampling.resampled(docs, wanted.limit(0), 50, 1).count() > 0
