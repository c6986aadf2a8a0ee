"""Rearranged texts against a plain version that splits with a regular expression. All texts are made up; some are odd on purpose."""

import hashlib
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from unitledger.llm import infill

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ODD = [None, "", " ", "one", " one", "one ", "\n\t a  b c \r\n", "é ü 漢字 😀 end", "has <P> inside", "x <S", "<M", "> P> <", "<M> only"]


def plainly(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    units = UNIT.findall(text)
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_plain_version_and_reads_back(spark):
    r = random.Random(5)
    texts = ODD * 4 + ["".join(r.choice(["a", "é", " ", "\n", "<", ">", "P", "S", " "]) for _ in range(r.randrange(60))) for _ in range(300)]
    rows = [(i, t, "clash", i) for i, t in enumerate(texts)] + [(None, "no id here", "clash", 0), (7, texts[7], "clash", 7), (7, texts[7], "clash", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, n long")
    made = infill.fill_in_middle(docs).withColumn("back", infill.original(F.col("output"), F.col("form"))).collect()
    assert len(made) == len(rows) and {m.form for m in made} == {"plain", "psm", "spm"}
    for m in made:
        assert (m.n, m.form, m.prefix_chars, m.middle_chars, m.output) == plainly(m.row.doc_id, m.row.text)
        assert m.back == (m.row.text or "") and m.row.row == "clash"
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("window", [1, 7, 1000])
def test_long_texts_are_moved_window_by_window(monkeypatch, window):
    monkeypatch.setattr(infill, "WINDOW", window)
    texts = pa.array(["word é " * 400, None, "tail"])
    form = pa.array([2, 2, 1])
    made = infill.rearranged(texts, pa.array([100, 5, 0]), pa.array([300, 9, 1]), form)
    assert made.field("output")[0].as_py() == "<S>" + units_between(300, None) + "<P>" + units_between(0, 100) + "<M>" + units_between(100, 300)
    assert infill.read_back(made.field("output"), made.field("form")).to_pylist() == ["word é " * 400, "", "tail"]


def units_between(start, end):
    return "".join(UNIT.findall("word é " * 400)[start:end])
