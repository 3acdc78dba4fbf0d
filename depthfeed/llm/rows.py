"""Carrying decisions about documents back to their rows.

Tables of decisions name a document by its id and a hash of its text. Rows
that share an id but not a text so keep decisions of their own, rows without
an id keep theirs too, and repeated rows agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def identified(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash and text of each row, and no other column."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")


def _same(docs: DataFrame, named: DataFrame) -> Column:
    # Structs are equal where both hold null.
    return F.struct(docs["doc_id"], F.xxhash64(docs["text"])) == F.struct(named["doc_id"], named["text_hash"])


def keep_one(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """One row of ``docs`` for each doc_id and text_hash in ``kept``, with all its columns."""
    every = F.struct(*[docs[c] for c in docs.columns])
    rows = docs.select(every.alias("row"), F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document"))
    names = kept.select(F.struct("doc_id", "text_hash").alias("document"))
    repeat = F.row_number().over(Window.partitionBy("document").orderBy(F.lit(0)))
    return rows.join(names, "document", "left_semi").withColumn("repeat", repeat).where("repeat = 1").select("row.*")


def drop(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id and text_hash do not stand in ``dropped``."""
    return docs.join(dropped, _same(docs, dropped), "left_anti")
