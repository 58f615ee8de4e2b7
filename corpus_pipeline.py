"""From raw documents to a training mix: five stages, each written before the next one reads it.

Every stage takes the documents that the one before it kept, with the columns
of the stored table, and returns them in the same shape. The last one adds how
often the mix takes each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.language import fit_languages, identify_languages
from pitchside.llm.line_dedup import drop_repeated_lines
from pitchside.llm.mixing import mix_sources
from pitchside.llm.phrase_index import build_index, contamination, phrase_matches
from pitchside.llm.shingle_join import near_duplicates
from pitchside.session import materialize
from pitchside.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language is recognised; the label learned from isn't changed."""
    found = identify_languages(docs, fit_languages(docs))
    return found.where("accepted").select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that nearly repeat earlier ones, and documents of which nothing is left."""
    kept = drop_repeated_lines(docs).where(F.expr("n_removed = 0") | F.col("text").rlike(r"\S"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    return _without(docs, near_duplicates(docs).where("doc_id <> component_id"))


def without_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that hold a passage of a benchmark item."""
    found = contamination(phrase_matches(build_index(docs), read_table(spark, folder, "benchmark")))
    return _without(docs, found.where("contaminated"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, and in ``repeats`` how often."""
    return mix_sources(docs).where("repeats > 0").select(*docs.columns, "repeats")


STAGES = [
    ("language", known_language),
    ("lines", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark_text),
    ("mix", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    return docs.join(materialize(gone.select("doc_id").distinct(), "gone"), "doc_id", "left_anti").select(*docs.columns)
