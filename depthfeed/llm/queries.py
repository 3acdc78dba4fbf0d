"""The text, page and vector jobs with the settings they run with in production.

Each takes a SparkSession and the folder of tables, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depthfeed.llm import (
    conversations,
    languages,
    licenses,
    minmax,
    mixing,
    neighbours,
    phrases,
    quality,
    simhash,
    spelling,
    tokens,
    urls,
    warc,
)
from depthfeed.sources.tables import read_table


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses and copyright phrases that each document names, with their places."""
    return licenses.license_labels(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies it belongs to."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", "fingerprint", "component_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the rules allow or block each page's URL."""
    return urls.filter_urls(read_table(spark, folder, "pages"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in a benchmark item word for word."""
    documents, benchmark = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return phrases.contamination(documents, benchmark).drop("text_hash")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality, by a model that never saw the labels of one document in five."""
    documents, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.train(documents, labels, learn=~held_out)
    return quality.scored(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's main language, by a model that learned from two documents in three."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = languages.train(documents, learn=~held_out)
    return languages.identified_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 4,096 tokens."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return tokens.token_counts(read_table(spark, folder, "documents"), model)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of sources by weight."""
    return mixing.words_taken(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each page as it comes back from a web archive: stored, or as a reference to an equal page."""
    return warc.archived_pages(read_table(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents that each one shares most of its word sequences with."""
    return minmax.near_copies(read_table(spark, folder, "documents")).drop("text_hash")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The words of all documents, each with the more frequent word that it may be a variant of."""
    return spelling.spelling_variants(read_table(spark, folder, "documents"))


def conversation_beginnings(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct beginning of the conversations: who shares it, and what sharing it saves."""
    return conversations.described_tree(read_table(spark, folder, "conversations"))
