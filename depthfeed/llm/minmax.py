"""MinHash near-duplicates from half as many hash functions: each gives its minimum and its maximum.

A text is the set of its word shingles. Under a random order of all shingles,
two sets have the same first shingle as often as their share of common ones
says, and the same last shingle as often again. So every hash evaluation is
used twice. Signature values are banded: sets that agree in a whole band meet
in a bucket, where they are compared in full.

A bucket is one task's work while it is small. A larger one is dealt into
parts, and each pair of parts is a task, so all members still meet. Tasks
return links that join up what they found close, not every pair.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthfeed.llm.components import connected_components
from depthfeed.llm.rows import identified
from depthfeed.llm.shared import checkpointed
from depthfeed.llm.words import SPACE, as_longs, cut, mixed, slices

SHINGLE, PERCENT = 5, 85
#: 50 hash functions give 100 values. Two sets that share 85% miss each other in all bands once in 125,000 times.
BANDS, ROWS = 20, 5
#: Members and shingles of a bucket that are compared in one task, if it has no more.
PART_MEMBERS, PART_SHINGLES = 1 << 11, 1 << 20

_STEP = np.uint64(0x9FB21C651E98DF25)


def shingles(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' shingles, repeats included, and where each text's begin (one more at the end).

    A text of fewer words has one shingle, the whole sequence; one without words has none.
    """
    words = cut(texts, ~SPACE)
    counts = words.counts
    n = np.where(counts >= size, counts - size + 1, counts > 0)
    first = np.concatenate([[0], np.cumsum(n)])
    start = np.repeat(words.first[:-1] - first[:-1], n) + np.arange(first[-1])
    end = np.repeat(words.first[1:], n)
    hashes = np.concatenate([words.hashes(), np.zeros(size, np.uint64)])
    total = np.zeros(len(start), np.uint64)
    for k in range(size):
        total = total * _STEP + np.where(start + k < end, hashes[start + k] | np.uint64(1), np.uint64(0))
    return mixed(total), first


def distinct_sets(hashes: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """Each text's shingles in order, without repeats."""
    return [np.unique(hashes[a:b]) for a, b in itertools.pairwise(first)]


def band_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text a row with the key of every band. Texts without shingles must be left out."""
    lows, highs = [], []
    for seed in range(1, BANDS * ROWS // 2 + 1):
        ranks = mixed(hashes ^ mixed(np.array([seed], np.uint64) * _STEP))
        lows.append(np.minimum.reduceat(ranks, first[:-1]))
        highs.append(np.maximum.reduceat(ranks, first[:-1]))
    values = np.array(lows + highs).reshape(BANDS, ROWS, -1)
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], values.shape[2], axis=1)
    for row in range(ROWS):
        keys = mixed(keys * _STEP + values[:, row])
    return keys.T


def close_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest position in its group. Sets are linked if they share ``percent`` of their union.

    A set is compared with all others at once, by counting how often they hold
    its elements. Sets of the largest group need no turn: others' turns find
    what links to it.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, element, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    holders = owner[np.argsort(element, kind="stable")]
    begin = np.cumsum(held) - held
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    group, waiting = np.arange(len(sets)), np.ones(len(sets), bool)
    while True:
        outside = waiting & (group != np.bincount(group).argmax())
        if not outside.any():
            return group
        i = int(outside.argmax())
        waiting[i] = False
        own = element[bounds[i] : bounds[i + 1]]
        runs = held[own]
        at = np.repeat(begin[own] - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
        common = np.bincount(holders[at], minlength=len(sets))
        near = 100 * common >= percent * (sizes + sizes[i] - common)
        joined = np.unique(group[near])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]


def _tasks(batches):
    """(task, names, texts) of each task. Rows are ordered by task; a text may come more than once."""
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("task", "name", "text"))))
    for task, members in itertools.groupby(rows, key=lambda row: row[0]):
        texts = {name: text for _, name, text in members}
        yield task, list(texts), list(texts.values())


def _members(sets: DataFrame) -> DataFrame:
    return sets.select("name", "text_hash", "n_shingles", F.explode("bands").alias("bucket"))


def _compared(sets: DataFrame) -> DataFrame:
    """Which sets are compared in which task: task, name, text_hash."""
    # Buckets with the same members are one.
    buckets = _members(sets).groupBy("bucket").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("size"), F.bit_xor("name").alias("x"), F.bit_xor(F.xxhash64("name")).alias("y")
    ).where("n > 1").groupBy("n", "x", "y").agg(F.min("bucket").alias("bucket"), F.max("size").alias("size"))
    parts = F.greatest(F.ceil(F.col("n") / PART_MEMBERS), F.ceil(F.col("size") / PART_SHINGLES))
    dealt = _members(sets).join(buckets.select("bucket", parts.alias("parts")), "bucket")
    part = F.pmod(F.xxhash64("name", "bucket"), "parts")
    met = dealt.select("name", "text_hash", "bucket", "parts", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    return met.where("parts = 1 or part <> other").select(
        F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("task"), "name", "text_hash"
    )


def near_copies(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The group of near copies that each row of ``docs`` belongs to.

    Result: doc_id, text_hash, n_shingles (distinct ones), component_id (the
    smallest doc_id of the group), kept (whether the row has that id). Two
    texts are linked if at least ``percent`` of their shingles taken together
    are in both; a group is what chains of links reach. Null and empty texts
    have no shingle and stay alone. Repeated rows are copies like any others.
    Rows without a doc_id belong to groups but don't name them; a group of
    such rows only has no component_id, and all of its rows are kept.
    """

    def signed(batches):
        for batch in slices(batches):
            hashes, first = shingles(batch["text"], shingle)
            sets = distinct_sets(hashes, first)
            some = np.array([len(s) > 0 for s in sets], bool)
            names = [int(mixed(s).sum(dtype=np.uint64)) for s in sets]
            keys = band_keys(hashes, np.append(first[:-1][some], first[-1])) if some.any() else np.zeros((0, BANDS), np.uint64)
            offsets = np.concatenate([[0], np.cumsum(some * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"], batch["text_hash"], pa.array([len(s) for s in sets], pa.int64()),
                    as_longs(np.array(names, np.uint64)), pa.ListArray.from_arrays(pa.array(offsets), as_longs(np.ascontiguousarray(keys).ravel())),
                ],
                names=["doc_id", "text_hash", "n_shingles", "name", "bands"],
            )

    def linked(batches):
        for _, names, texts in _tasks(batches):
            group = close_sets(distinct_sets(*shingles(pa.array(texts, pa.string()), shingle)), percent)
            names, apart = np.array(names, np.int64), group != np.arange(len(group))
            yield pa.RecordBatch.from_arrays([pa.array(names[apart]), pa.array(names[group[apart]])], names=["a", "b"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, text_hash bigint, n_shingles bigint, name bigint, bands array<bigint>"
    signatures = checkpointed(identified(docs).mapInArrow(signed, schema))
    sets = checkpointed(signatures.where("n_shingles > 0").drop("doc_id").dropDuplicates(["name"]))
    texts = identified(docs).select("text_hash", "text").dropDuplicates(["text_hash"])
    met = _compared(sets).join(texts, "text_hash").select("task", "name", "text")
    links = met.repartition("task").sortWithinPartitions("task").mapInArrow(linked, "a bigint, b bigint")
    components = connected_components(links).withColumnRenamed("item", "name")

    first_ids = signatures.where("n_shingles > 0").groupBy("name").agg(F.min("doc_id").alias("first_id"))
    grouped = first_ids.join(components, "name", "left").withColumn("component", F.coalesce("component", "name"))
    lowest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = grouped.join(lowest, "component").select("name", "component_id")
    found = signatures.drop("bands").join(groups, "name", "left")
    component_id = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "text_hash", "n_shingles", component_id.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
