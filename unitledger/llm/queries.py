"""Corpus jobs over a folder of tables, ready to run: each takes (spark, folder) and returns a result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitledger.llm import chat, decontaminate, infill, language_model, languages, mixing, pseudonyms, quality, repeats, reputation, resampling, simhash, wrappers

#: Session setting with the secret that pseudonyms depend on. Without it they are stable, but anyone can compute them.
KEY_SETTING = "unitledger.pseudonym.key"
#: Sites that are allowed or blocked whatever their reputation; the longest that covers a page decides.
SITE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def pseudonym_key(spark: SparkSession) -> str:
    return spark.conf.get(KEY_SETTING, "unitledger")


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def pseudonymised_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text with personal data replaced, and the number of values replaced."""
    return documents(spark, base_dir).select("doc_id", pseudonyms.pseudonyms(F.col("text"), pseudonym_key(spark)).alias("new")).select("doc_id", "new.*")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found inside documents."""
    found = decontaminate.contained_items(documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return found.select("doc_id", "item_id", "n_shingles", "n_found", "containment")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the component of near-duplicates it belongs to."""
    found = simhash.near_duplicates(documents(spark, base_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def mixing_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix takes."""
    plan = mixing.plan_mix(documents(spark, base_dir))
    return plan.select("row.doc_id", "size", F.col("source_size").cast("long").alias("source_size"), "target", (F.col("size") * F.col("times")).alias("taken"), "times")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's measures and whether it is kept."""
    judged = quality.judge(documents(spark, base_dir))
    measures = [F.col(f"measures.{name}") for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("row.doc_id", *measures, "base_failed", "kept", "p_good")


def chat_digests(log: DataFrame) -> DataFrame:
    """Per conversation of an event log: size and checksums of what can be read back from its formatted text."""
    done = chat.formatted(chat.final_messages(log)).withColumn("turns", chat.read_turns(F.col("text")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: chat.unescaped(s.text)), "")
    return done.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = wrappers.main_text(spark.read.parquet(f"{base_dir}/pages.parquet"))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether to take each web page, by site rules and host reputation.

    A page's outcome is the label of its document, whose id is the number in the page's path.
    """
    pages, labels = (spark.read.parquet(f"{base_dir}/{name}.parquet") for name in ("pages", "labels"))
    bad = labels.groupBy(F.col("doc_id").alias("labelled")).agg(F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    number = F.regexp_extract("url", r"/(\d{1,18})(?!\d)", 1).try_cast("long")
    known = pages.select("page_id", "url", number.alias("number")).join(bad, F.col("number") == F.col("labelled"), "left")
    judged = reputation.judge(known, F.col("bad"), SITE_RULES)
    return judged.select("row.page_id", "host", "path", "rule", "verdict", "bad_at_least")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document is left once all 400-byte strings that occur again are removed."""
    return repeats.repeated_strings(documents(spark, base_dir))


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language model's score of every document, learnt from four fifths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    found = language_model.scores(documents(spark, base_dir), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def text_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learnt from the labels of four fifths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    found = languages.identified(documents(spark, base_dir), F.col("lang"), ~held_out)
    return found.select("row.doc_id", "language", "score", "sure").select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score", "sure")


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much every document resembles the benchmark texts, and the tenth that is drawn by it."""
    return resampling.ranked(resampling.scored(documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet")))


def infill_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each document is rearranged for filling in a missing middle, with checksums of the new text and of what is read back from it."""
    made = infill.fill_in_middle(documents(spark, base_dir))
    back = infill.original(F.col("output"), F.col("form"))
    return made.select("row.doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"))
