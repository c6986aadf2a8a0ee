"""Language identification on invented languages with letters in common. All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

from unitledger.llm import languages

SYLLABLES = {"aa": ["ka", "to", "mi", "ré", "un"], "bb": ["ka", "to", "sch", "ig", "un"], "cc": ["ло", "ка", "ми", "то"]}


def say(r, language, words):
    return " ".join("".join(r.choices(SYLLABLES[language], k=r.randint(2, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    r = random.Random(1)
    rows = [(i, say(r, name, r.randint(3, 200)), name) for i in range(900) for name in [r.choice("aab") * 2 if i % 9 else "cc"]]
    rows += [(2000, None, "aa"), (2001, "", "aa"), (2002, "123 ½ !", "bb"), (2003, rows[0][1], None), (2003, rows[0][1], None), (None, say(r, "bb", 9), "bb")]
    rows += [(2004, say(r, "aa", 300_000), None)]
    return spark.createDataFrame([(*x, "clash", 0.5) for x in rows], "doc_id long, text string, lang string, row string, score double").cache()


def test_held_out_texts_are_identified(docs):
    found = languages.identified(docs, F.col("lang"), F.col("doc_id") % 5 != 0).collect()
    assert len(found) == docs.count()
    held_out = [f for f in found if f.row.doc_id is not None and f.row.doc_id % 5 == 0 and f.row.doc_id < 1000]
    assert sum(f.language == f.row.lang for f in held_out) >= 0.98 * len(held_out)
    assert sum(f.sure for f in held_out) > 0.8 * len(held_out) and all(0 <= f.score <= 1 for f in found)
    by_id = {f.row.doc_id: f for f in found}
    assert all((by_id[i].language, by_id[i].score, by_id[i].sure) == ("und", 0.0, False) for i in (2000, 2001, 2002))
    assert by_id[2003].language == by_id[0].language and by_id[None].language == "bb" and by_id[2004].language == "aa"


def test_nothing_to_learn_from(docs):
    assert {f.language for f in languages.identified(docs, F.col("lang"), F.lit(False)).collect()} == {"und"}
    assert languages.identified(docs.limit(0), F.col("lang"), F.lit(True)).count() == 0
    one = languages.identified(docs.where("lang = 'aa'"), F.col("lang"), F.lit(True)).where("doc_id < 900")
    assert {(f.language, f.score) for f in one.collect()} == {("aa", 1.0)}


def test_labels_repeated_beyond_measure_stay_bounded(spark):
    docs = spark.createDataFrame([(1, "the same text", "aa")] * 3000 + [(i, f"other text {i}", "aa") for i in range(2, 400)], "doc_id long, text string, lang string")
    taken = languages.labelled_passages(docs, F.col("lang"), F.lit(True), 100, 5)
    assert len(taken) <= 1000 and len(set(taken)) == len(taken)
