"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, base_dir), where ``base_dir`` also holds the
``benchmark`` table, and returns documents. Its result is written and read back, so
a stage that is lost with its executors starts from its predecessor's files.

No stage fails on odd rows. Documents without text are rejected by the quality rules, equal
rows are near-duplicates of which one stays, a NULL id or source is a value like any other,
further columns are carried along, and without documents the result is empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitledger.llm import decontaminate, mixing, pseudonyms, quality, simhash
from unitledger.llm.queries import documents, pseudonym_key


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.judge(docs).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontaminate.decontaminated(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with pseudonyms in place of personal data, and ``n_chars`` of the new text."""
    columns = docs.columns
    done = pseudonyms.with_pseudonyms(docs, pseudonym_key(spark))
    return done.withColumn("n_chars", F.length("text").cast("long")).select(*columns) if "n_chars" in columns else done


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The training mix: documents repeated or left out to meet the sources' target weights."""
    return mixing.mix(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("personal data", hide_personal_data),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training mix of ``documents``; stage results go to a new folder in the shared checkpoint folder, else the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    folder = f"{root.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = documents(spark, base_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
