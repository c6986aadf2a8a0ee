"""The corpus pipeline from end to end. All texts are made up; some are odd on purpose."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the a of and to in is was river stone light carries under morning quiet garden bridge letter window harbour season follows every little answer".split()


def prose(seed, sentences=12):
    r = random.Random(seed)
    return " ".join(" ".join(r.choices(WORDS, k=r.randint(7, 14))).capitalize() + f" {seed}x{i}." for i in range(sentences))


def run(spark, folder, documents, items):
    rows = [(i, t, "en", s, len(t or "")) for i, t, s in documents]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_each_stage_takes_effect(spark, tmp_path):
    item = " ".join(random.Random(0).choices(WORDS, k=30))
    documents = [(i, prose(i), f"s{i % 3}") for i in range(60)]
    documents += [(100, prose(1), "s0"), (1, prose(1), "s1"), (101, prose(200) + " " + item, "s1"), (102, None, "s1"), (103, "", None), (104, "too short", "s2")]
    documents += [(105, prose(300) + " Write to ann@mail.example.com.", None)]
    mixed = run(spark, tmp_path, documents, [(1, item), (2, None)])
    assert [c.split()[0] for c in COLUMNS.split(", ")] == mixed.columns
    rows = mixed.collect()
    kept = {r.doc_id for r in rows}
    assert kept and not kept & {100, 101, 102, 103, 104} and sum(i in kept for i in range(60)) > 30
    assert not any("ann@mail" in r.text for r in rows) and all(r.n_chars == len(r.text) for r in rows)
    assert len(rows) > len(kept)  # the mix is half as large again


def test_no_documents(spark, tmp_path):
    assert run(spark, tmp_path, [], []).count() == 0


def test_stages_in_order():
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality rules", "near-duplicates", "benchmark decontamination", "personal data", "source mixing"]
