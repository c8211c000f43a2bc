"""Prepares a text corpus for training: from the table ``documents`` to token
ids of clean, distinct documents.

Each stage takes the documents that the one before it kept and returns those
that go on, with the same columns; the last returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gymledger.llm import bpe, decontaminate, exact_dedup, language_id, near_dedup
from gymledger.llm.common import staged
from gymledger.llm.queries import table, tokenizer_file

# Least posterior of a document's language, and least fit to it, halfway between
# evenly spread n-grams and the language's own texts; below either the text is
# in none of the languages.
SURE, FITTING = 0.5, 0.5


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents written in one of the languages the corpus is labelled with."""
    found = language_id.identify_with_fit(docs, language_id.train(docs))
    return found.filter((F.col("lang_score") >= SURE) & (F.col("lang_fit") >= FITTING)) \
        .select(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every text."""
    return exact_dedup.drop_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontaminate.remove_documents(
        decontaminate.find_benchmark(docs, table(spark, folder, "benchmark")))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    coded = bpe.tokenized(docs, tokenizer_file())
    return coded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"),
                        "token_ids", F.col("decoded").eqNullSafe(F.coalesce("text", F.lit("")))
                        .alias("decodes_to_text"))


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("benchmark passages", without_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each stage's result
    written to the shared work folder before the next reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
