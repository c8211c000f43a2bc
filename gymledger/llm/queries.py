"""The corpus operators applied to a folder of tables, each a function of
``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gymledger.llm import (bpe, decontaminate, exact_dedup, language_id, line_dedup, main_text,
                           near_dedup, periodic_runs, repeated_text, secrets, toxicity, warc)

TOKENIZER = "byte_bpe_50k.json"
# Documents of at least this score count as toxic.
TOXIC_SCORE = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = table(spark, folder, "documents")
    apart = language_id.held_out("doc_id")
    model = language_id.train(docs.filter(~apart))
    return language_id.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", apart.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text per document."""
    return bpe.token_digests(table(spark, folder, "documents"), tokenizer_file())


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's WARC record, written and read back."""
    return warc.archived(table(spark, folder, "pages")).select(
        F.col("page_id").cast("long").alias("page_id"), F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"), "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract(table(spark, folder, "pages")).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long")
        .alias("n_chars"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = decontaminate.find_benchmark(table(spark, folder, "documents").select("doc_id", "text"),
                                         table(spark, folder, "benchmark"))
    hits = F.col("benchmark_hits")
    n_hit = F.aggregate(hits["spans"], F.struct(F.lit(0).alias("sum"), F.lit(-1).alias("sign")),
                        lambda a, x: F.struct((a["sum"] + a["sign"] * x).alias("sum"),
                                              (-a["sign"]).alias("sign")))["sum"].cast("long")
    return found.select("doc_id", hits["n_words"].alias("n_words"), n_hit.alias("n_hit"),
                        F.size(hits["items"]).cast("long").alias("n_items"),
                        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy that stays and the size of its group."""
    groups = exact_dedup.duplicate_groups(table(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                         F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    groups = near_dedup.near_duplicates(table(spark, folder, "documents"), words=3, percent=85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                         F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def repeated_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that occur earlier."""
    docs = table(spark, folder, "documents")
    return line_dedup.drop_repeated_lines(docs).select(
        "doc_id", F.size("removed_lines").alias("n_removed"), "removed_lines", "text")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document, with those that look live."""
    found = secrets.find_secrets(table(spark, folder, "documents"))

    def count(kind: int):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select(
        F.col("id").alias("doc_id"), count(0).alias("n_assign"), count(1).alias("n_access"),
        count(2).alias("n_hex"), F.sha2(secrets.labels(base), 256).alias("base_sha256"),
        secrets.labels(F.col("secrets")).alias("spans"),
        secrets.labels(F.filter("secrets", lambda s: s["live"])).alias("live_spans"))


def repeated_text_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and what is left."""
    left = repeated_text.remove_repeated(table(spark, folder, "documents"))
    n_spans = (F.size("removed") / 2).cast("long")
    return left.select(F.col("id").alias("doc_id"), "n_bytes",
                       (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
                       n_spans.alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, the one with most periods, and
    digests of all runs and of the text without their repeats."""
    found = periodic_runs.collapse_runs(docs)

    def more_periods(best, run):
        new, old = run["length"] * best["period"], best["length"] * run["period"]
        return F.when(new > old, run).otherwise(best)

    # runs are in order of start and period, so the first of equal ones stays
    best = F.aggregate("runs", F.get("runs", F.lit(0)), more_periods)
    lines = F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256",
        "collapsed_sha256")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from two thirds of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    apart = language_id.held_out("doc_id")
    model = toxicity.train(docs, table(spark, folder, "labels").filter(~apart))
    return toxicity.score(docs, model, score_col="score").select(
        "doc_id", apart.alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
