"""Nearest neighbours: exact search over all vectors by blocks of 8-bit products.

Vectors are cut into blocks, and each block of queries meets each block of
candidates in one matrix product of 8-bit numbers. The rounding error of such
a product has a bound, so it gives a distance that no candidate can be nearer
than. Only pairs that may still be among a query's nearest are computed in
double precision. Heaps merge what the blocks found.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depthfeed.llm.shared import checkpointed

NEAREST = 10
#: Queries and candidates of a block.
QUERIES, CANDIDATES = 256, 4096
#: Blocks of candidates that lie together where there are many, so that queries are sent there once for all of them.
LOT_BLOCKS = 64
#: Blocks of queries whose nearest a task keeps at once while it merges.
KEPT = 64
#: Pairs that are computed in double precision at once.
PAIRS = 1 << 16


def usable(vector: Column) -> Column:
    """Whether a vector takes part: it has only finite numbers, and not only zeros."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Vectors of equal dimension packed into blocks of up to ``size``: block, dimension, ids, vectors."""

    def pack(batches):
        waiting: dict[int, list] = {}

        def block(dimension):
            ids, values = zip(*waiting.pop(dimension))
            return pa.RecordBatch.from_pydict({
                "dimension": pa.array([dimension], pa.int32()),
                "ids": [np.array(ids, np.int64).tobytes()],
                "vectors": [np.concatenate(values).tobytes()],
            })

        for batch in batches:
            values, offsets = batch["vector"].flatten().to_numpy(), batch["vector"].offsets.to_numpy()
            offsets = offsets - offsets[0]
            for vec_id, start, end in zip(batch["vec_id"].to_pylist(), offsets[:-1], offsets[1:]):
                group = waiting.setdefault(int(end - start), [])
                group.append((vec_id, values[start:end]))
                if len(group) == size:
                    yield block(int(end - start))
        for dimension in list(waiting):
            yield block(dimension)

    packed = vectors.mapInArrow(pack, "dimension int, ids binary, vectors binary")
    return packed.withColumn("block", F.xxhash64("ids"))


def lots_of(blocks: int, tasks: int) -> int:
    """How many lots the blocks of candidates are dealt to: enough for all tasks, but few of many blocks each."""
    return max(1, min(blocks, 4 * tasks), -(-blocks // LOT_BLOCKS))


def _power(largest: np.ndarray) -> np.ndarray:
    """A power of two close above the numbers. To divide by it is exact."""
    return np.exp2(np.clip(np.frexp(largest)[1], -1021, 1023).astype(np.float64))


def _rounded(vectors: np.ndarray):
    """Vectors as 8-bit numbers and a scale, with the lengths of the vectors, of the rounded ones and of the error."""
    # A vector may be nothing next to others, as far as double precision goes.
    scale = np.maximum(np.abs(vectors).max(axis=1), 1e-300) / 127
    codes = np.rint(vectors / scale[:, None]).astype(np.int8)
    rounded = codes * scale[:, None]
    length = lambda x: np.sqrt((x * x).sum(axis=1))
    return codes, scale, length(vectors), length(rounded), length(vectors - rounded)


def nearest_in_block(query_ids, queries, ids, vectors, nearest: int = NEAREST) -> list[list[tuple[float, int]]]:
    """For each query its nearest (distance, id) pairs among ``vectors`` but those with its own id, nearest first."""
    # Squares of very large numbers would overflow, so the bounds are those of smaller vectors.
    unit = _power(max(np.abs(queries).max(), np.abs(vectors).max()))
    codes, scale, size, rounded_size, error = _rounded(queries / unit)
    codes_2, scale_2, size_2, rounded_size_2, error_2 = _rounded(vectors / unit)
    # Sums of products of 8-bit numbers are whole; up to 2**24 single precision holds them exactly.
    kind = np.float32 if queries.shape[1] * 127**2 < 1 << 24 else np.float64
    product = (codes.astype(kind) @ codes_2.astype(kind).T) * scale[:, None] * scale_2
    slack = error[:, None] * size_2 + rounded_size[:, None] * error_2
    squares = (size**2)[:, None] + size_2**2
    slack += 1e-9 * squares
    least, most = squares - 2 * (product + slack), squares - 2 * (product - slack)
    own = query_ids[:, None] == ids
    least[own] = most[own] = np.inf
    if len(ids) > nearest:
        # As many candidates are surely no farther than this.
        limit = np.partition(most, nearest - 1, axis=1)[:, nearest - 1 : nearest]
        near = (least <= limit) & ~own
    else:
        near = ~own
    row, column = np.nonzero(near)
    distance = np.empty(len(row))
    for start in range(0, len(row), PAIRS):
        part = slice(start, start + PAIRS)
        apart = queries[row[part]] - vectors[column[part]]
        unit = _power(np.abs(apart).max(axis=1, initial=0))
        apart /= unit[:, None]
        distance[part] = np.sqrt((apart * apart).sum(axis=1)) * unit
    order = np.lexsort((ids[column], distance, row))
    bounds = np.searchsorted(row[order], np.arange(len(queries) + 1))
    chosen = [order[a : min(b, a + nearest)] for a, b in zip(bounds[:-1], bounds[1:])]
    return [list(zip(distance[c].tolist(), ids[column[c]].tolist())) for c in chosen]


def nearest_neighbours(vectors: DataFrame, is_query: Column, nearest: int = NEAREST) -> DataFrame:
    """The nearest vectors of each query: query_id, rank (from 1), vec_id, score (the Euclidean distance).

    ``vectors`` has vec_id and embedding; ``is_query`` is an expression over
    vec_id. All vectors but the query's own are candidates; equal distances
    rank by vec_id. Vectors that are null, all zero, or hold a null or a
    number that isn't finite take no part, nor do those without an id. An id
    with several vectors has the smallest. Vectors of different dimension
    aren't compared. Queries with no candidate have no row.
    """
    single = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).groupBy("vec_id").agg(
        F.min("embedding").cast("array<double>").alias("vector")
    )
    single = checkpointed(single)
    candidates = checkpointed(_blocks(single, CANDIDATES))
    queries = _blocks(single.where(is_query), QUERIES)
    # Blocks of candidates are dealt to lots, and every block of queries goes to every lot.
    lots = lots_of(candidates.count(), vectors.sparkSession.sparkContext.defaultParallelism)
    candidates = candidates.withColumn("lot", F.pmod("block", F.lit(lots)))
    queries = queries.select(
        "dimension", F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lots - 1).cast("long"))).alias("lot"),
    )

    def search(batches):
        found: dict[int, tuple[np.ndarray, list]] = {}

        def rows(block):
            query_ids, best = found.pop(block)
            flat = [(q, vec_id, score) for q, pairs in zip(query_ids.tolist(), best) for score, vec_id in pairs]
            return pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in flat], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                names=["query_id", "vec_id", "score"],
            )

        for batch in batches:
            for n in range(len(batch)):
                pair = {name: batch[name][n] for name in batch.schema.names}
                unpack = lambda name, kind: np.frombuffer(pair[name].as_buffer(), kind)
                dimension, block = pair["dimension"].as_py(), pair["query_block"].as_py()
                query_ids = unpack("query_ids", np.int64)
                new = nearest_in_block(
                    query_ids, unpack("queries", np.float64).reshape(-1, dimension),
                    unpack("ids", np.int64), unpack("vectors", np.float64).reshape(-1, dimension), nearest,
                )
                if block in found:
                    new = [heapq.nsmallest(nearest, a + b) for a, b in zip(found[block][1], new)]
                found[block] = query_ids.copy(), new
                if len(found) > KEPT:
                    yield rows(next(iter(found)))
        for block in list(found):
            yield rows(block)

    pairs = candidates.join(queries, ["lot", "dimension"]).select("dimension", "query_block", "query_ids", "queries", "ids", "vectors")
    found = pairs.mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
