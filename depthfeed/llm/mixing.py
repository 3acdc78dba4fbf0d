"""Mixing sources to target weights by systematic sampling.

Each source gets a target number of words. All its documents are then expected
in ``target / source size`` copies. Laid end to end, these expectations form a
line; with one random offset for the source, a document comes out once for
every whole number that falls into its stretch. Documents lie on the line in
order of size, so copies are spread evenly over short and long texts and the
words taken stay near the target.

The place of a document on the line needs a running count of a whole source,
which may hold a large part of all rows. Documents are therefore counted in
many small lots first; a source's lots are few, whatever the number of its
documents, and a document is then numbered within its lot alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthfeed.llm.shared import checkpointed

#: Lots of each class of sizes; a class spans a sixteenth of a doubling.
LOTS = 256
WORD = r"[^\x20\x09-\x0D]+"
#: Words that go into the mix for each word there is, and the most copies of any source.
SHARE, MOST = 1.5, 2.0
WEIGHTS = (3.0, 1.0, 2.0)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """The target of each source: source, source_size, target.

    ``sizes`` has source and size. Sources take the ``weights`` in turn, in
    order of their names with null last. Together they get ``share`` of all
    words by weight, but none more than ``most`` times its own size; what lies
    above is given to the others by weight until no source is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy(F.lit(0))
    by_name = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = totals.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (by_name % len(weights) + 1).cast("int"))
    ).withColumn("room", most * F.col("source_size"))
    # Raise the level (words for a weight of one) and the sources fill up in this order. The level that holds is the
    # first that doesn't overfill the next source.
    filling = everything.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("room").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    not_full = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levels = (
        weighed.withColumn("turn", F.row_number().over(filling))
        .withColumn("level", (share * F.sum("source_size").over(everything) - full) / not_full)
    )
    holds = F.when(F.col("level") * F.col("weight") <= F.col("room"), F.struct("turn", "level"))
    level = F.min(holds).over(everything)["level"]
    target = F.least("room", F.coalesce(level * F.col("weight"), "room"))
    return levels.select("source", "source_size", target.alias("target"))


def with_copies(docs: DataFrame, size: Column, seed: int = 0, **goals) -> DataFrame:
    """How often each row of ``docs`` is taken: doc, size, source_size, target, copies.

    ``doc`` is a struct of all columns of ``docs``, which need doc_id and
    source; ``size`` is an expression over them. Rows without a source form a
    source of their own. A source without words is not taken. The same rows
    give the same copies in every run.
    """
    power = F.floor(F.log2(F.greatest("size", F.lit(1))))
    laid = (
        docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), size.alias("size"))
        .withColumn("source", F.coalesce(F.concat(F.lit("="), "doc.source"), F.lit("")))
        # Never null, so that the join below doesn't count the words again to look for nulls.
        .withColumn("size_class", F.coalesce(F.floor(16 * (power + F.col("size") / F.pow(F.lit(2.0), power))), F.lit(0)))
        .withColumn("lot", F.pmod(F.xxhash64("doc.doc_id"), F.lit(LOTS)))
    )
    lot = ["source", "size_class", "lot"]
    lots = checkpointed(laid.groupBy(lot).agg(F.count("*").alias("n"), F.sum("size").alias("lot_size")))
    named = lots.select(F.expr("substr(nullif(source, ''), 2)").alias("source"), F.col("lot_size").alias("size"))
    targets = source_targets(named, **goals).withColumn("source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    line = Window.partitionBy("source").orderBy("size_class", "lot").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(line), F.lit(0))
    placed = lots.select(*lot, before.alias("before")).join(targets, "source")
    # Rows of a lot come together for the join and stay there to be numbered.
    ties = [F.xxhash64("doc.text")] if "text" in docs.columns else []
    place = F.col("before") + F.row_number().over(Window.partitionBy(lot).orderBy("doc.doc_id", "size", *ties))
    expected = F.col("target") / F.nullif("source_size", F.lit(0))
    # The offset has few binary places, so that sums with it stay exact for billions of documents.
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 16)) / float(1 << 16)
    crossed = F.floor(offset + F.col("place") * expected) - F.floor(offset + (F.col("place") - 1) * expected)
    return (
        laid.join(placed, lot)
        .withColumn("place", place)
        .select("doc", "size", "source_size", "target", F.coalesce(crossed, F.lit(0)).alias("copies"))
    )


def words_taken(docs: DataFrame) -> DataFrame:
    """How many words the mix takes of each row: doc_id, size, source_size, target, taken."""
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("words"))
    return with_copies(sized, F.col("words")).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    taken = with_copies(docs, word_count(F.col("text"))).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc.*")
