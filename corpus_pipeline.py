"""From raw documents to a training mix: five stages, each on all that the one before kept.

``run`` writes every stage's documents to the shared folder before the next
one reads them, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthfeed.llm import languages, mixing, phrases, quality, simhash
from depthfeed.llm.shared import written
from depthfeed.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the quality labels takes for good."""
    return quality.only_good(docs, quality.train(docs, read_table(spark, sf_dir, "labels"), learn=F.lit(True)))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are mostly in one of the corpus's languages."""
    return languages.only_identified(docs, languages.train(docs, learn=F.lit(True)))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.without_near_duplicates(docs)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't repeat items of the benchmark."""
    return phrases.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed(docs)


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near duplicates", one_of_near_duplicates),
    ("benchmark", no_benchmark_text),
    ("mix", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
