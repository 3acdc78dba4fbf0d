"""The tree of all conversation beginnings, from double-array tries over sorted runs of conversations.

Conversations that begin alike share the cost of their common turns when a
model reads them; the tree shows where they part. Each conversation becomes
the sequence of its turns' hashes, and equal sequences are counted once. All
sequences are sorted across the cluster, so that conversations with a common
beginning lie together, and cut into runs of limited size. A task packs each
run into a double-array trie and walks it once for all conversations.

Only beginnings at the edge of a run occur in more than one trie. Each run
knows how much of its first sequence the run before had already, and leaves
that out where something is counted once; so all figures of a shared
beginning are plain sums over its tries.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthfeed.llm.shared import checkpointed
from depthfeed.llm.words import mixed

#: Turns that one trie holds, unless a single conversation has more.
RUN_TURNS = 1 << 20
#: Numbers of conversations that are written out together before they are hashed.
SPAN = 256

_STEP = np.uint64(0x9FB21C651E98DF25)


class DoubleArray:
    """A trie in two arrays: the child of state s by code c is base[s] + c, if check there names s.

    Built from nodes in breadth-first order: ``parent`` and ``code`` of each,
    where node 0 is the root and siblings have ascending codes. ``slot`` gives
    each node its state.
    """

    def __init__(self, parent: np.ndarray, code: np.ndarray):
        n, codes = len(parent), int(code.max(initial=0)) + 1
        children = np.bincount(parent[1:], minlength=n)
        begin = 1 + np.cumsum(children) - children
        base, self.slot = np.zeros(n, np.int64), np.zeros(n, np.int64)
        free = np.ones(2 * (n + codes), bool)
        free[0] = False
        # Nodes with several children are placed first, the widest before all; single children fill the gaps.
        several = np.flatnonzero(children > 1)
        at, width = 1, 0
        for node in several[np.argsort(-children[several], kind="stable")]:
            own = code[begin[node] : begin[node] + children[node]]
            if len(own) != width:
                at, width = 1, len(own)
            tried = max(1, (1 << 12) // width)
            while True:
                if at + tried + codes > len(free):
                    free = np.concatenate([free, np.ones(len(free) + tried, bool)])
                fits = free[np.arange(at, at + tried)[:, None] + (own - own[0])].all(axis=1)
                if fits.any():
                    at += int(fits.argmax())
                    break
                at += tried
            base[node] = at - own[0]
            self.slot[begin[node] : begin[node] + width] = base[node] + own
            free[base[node] + own] = False
        single = np.flatnonzero(children == 1)
        if (short := len(single) - int(free.sum())) > 0:
            free = np.concatenate([free, np.ones(short, bool)])
        self.slot[begin[single]] = np.flatnonzero(free)[: len(single)]
        base[single] = self.slot[begin[single]] - code[begin[single]]
        size = int(self.slot.max()) + codes + 1
        self.base, self.check = np.zeros(size, np.int64), np.full(size, -1)
        self.base[self.slot] = base
        self.check[self.slot[1:]] = self.slot[parent[1:]]

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The states that the codes lead to; -1 where there is no such child."""
        to = self.base[states] + codes
        inside = (to > 0) & (to < len(self.check))
        to = np.where(inside, to, 0)
        return np.where(inside & (self.check[to] == states), to, -1)


def nodes_of(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parent, code and depth of all beginnings of sorted sequences, breadth first. Sequence i is codes[bounds[i]:bounds[i+1]]."""
    parents, own, depths = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
    alive, node, n, depth = np.arange(len(bounds) - 1), np.zeros(len(bounds) - 1, np.int64), 1, 0
    while True:
        longer = bounds[alive + 1] - bounds[alive] > depth
        alive, node = alive[longer], node[longer]
        if not len(alive):
            return np.concatenate(parents), np.concatenate(own), np.concatenate(depths)
        code = codes[bounds[alive] + depth]
        new = np.ones(len(alive), bool)
        new[1:] = (node[1:] != node[:-1]) | (code[1:] != code[:-1])
        depth += 1
        parents.append(node[new])
        own.append(code[new])
        depths.append(np.full(new.sum(), depth))
        node = n + np.cumsum(new) - 1
        n += int(new.sum())


def common_start(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


def run_figures(turns, lengths, bounds, copies, first, known: int, before: int) -> dict[str, np.ndarray]:
    """What a run of sorted, distinct sequences adds to the figures of each beginning.

    ``copies`` conversations have each sequence, ``first`` is the smallest.
    The run before shares the first ``known`` turns of the first sequence (-1:
    there is none) and ended with a sequence of ``before`` turns.
    """
    _, codes = np.unique(turns, return_inverse=True)
    parent, code, depth = nodes_of(codes, bounds)
    trie = DoubleArray(parent, code)
    number = np.zeros(len(trie.check), np.int64)
    number[trie.slot] = np.arange(len(parent))

    n, size = np.zeros(len(parent), np.int64), np.zeros(len(parent), np.int64)
    name, smallest = np.zeros(len(parent), np.uint64), np.full(len(parent), np.iinfo(np.int64).max)
    ends, new = np.zeros(len(bounds) - 1, np.int64), np.ones(len(parent), bool)
    leaves = (np.bincount(parent[1:], minlength=len(parent)) == 0).astype(np.int64)
    alive, state, level = np.arange(len(bounds) - 1), np.zeros(len(bounds) - 1, np.int64), 0
    while len(alive):
        node = number[state]
        np.add.at(n, node, copies[alive])
        np.minimum.at(smallest, node, first[alive])
        if alive[0] == 0 and level <= known:
            new[node[0]] = False
            leaves[node[0]] -= level == known == before  # it was a leaf until now
        over = bounds[alive + 1] - bounds[alive] == level
        ends[alive[over]] = node[over]
        alive, state, node = alive[~over], state[~over], node[~over]
        at = bounds[alive] + level
        state = trie.step(state, codes[at])
        size[number[state]] = lengths[at]
        name[number[state]] = mixed((name[node] + np.uint64(1)) * _STEP + turns[at].view(np.uint64))
        level += 1

    children = np.bincount(parent[1:], weights=new[1:], minlength=len(parent)).astype(np.int64)
    saved = (n - new) * size
    edges = np.flatnonzero(np.diff(depth, append=-1))[::-1] + 1
    for start, end in zip([*edges[1:], 0], edges):
        if start:
            np.add.at(leaves, parent[start:end], leaves[start:end])
            np.add.at(saved, parent[start:end], saved[start:end])
    return {
        "node": name.view(np.int64), "parent": name[parent].view(np.int64), "depth": depth, "conv_id": smallest,
        "n_convs": n, "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "ends": ends,
    }


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation as a row: conv_id, turns (a hash of role and text each), lengths (code points of the texts)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), F.xxhash64(role, text).alias("hash"), F.length(text).cast("bigint").alias("length"))
    ordered = F.sort_array(F.collect_list("said"))
    found = turns.where("conv_id is not null").select("conv_id", turn.alias("said")).groupBy("conv_id").agg(ordered.alias("said"))
    if conversations is not None:
        found = conversations.where("conv_id is not null").select("conv_id").distinct().join(found, "conv_id", "left")
    none = F.array().cast("array<bigint>")
    return found.select("conv_id", F.coalesce("said.hash", none).alias("turns"), F.coalesce("said.length", none).alias("lengths"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """All beginnings of conversations, and where each conversation ends.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by turn,
    null first, then by role and a hash of the text; null roles and texts are
    empty. Rows without a conv_id belong to no conversation. ``conversations``
    may list more conv_ids, which then have no turns.

    The first table has a row for each distinct beginning, from the empty one:
    conv_id (the smallest with it), depth (its turns), parent_conv_id,
    n_convs, n_children, n_leaves (beginnings below it that nothing continues,
    itself included), saved_tokens (code points that need not be read again if
    each turn below is read once), and ``ending``, which names the
    conversations that end there. The second has conv_id and ending.
    """
    told = checkpointed(sequences(turns, conversations).withColumn("ending", F.xxhash64("turns")))
    distinct = told.groupBy("turns", "lengths", "ending").agg(F.count("*").alias("copies"), F.min("conv_id").cast("bigint").alias("first"))
    ordered = checkpointed(
        distinct.repartitionByRange("turns").sortWithinPartitions("turns").withColumn("part", F.spark_partition_id())
    )
    # One row for each part: how its first sequence continues the last one of the part before.
    edges = ordered.groupBy("part").agg(F.min("turns").alias("low"), F.max("turns").alias("high")).orderBy("part")
    joints, last = {}, None
    for row in edges.toLocalIterator():
        low, high = np.array(row["low"], np.int64), np.array(row["high"], np.int64)
        joints[row["part"]] = (-1, -1) if last is None else (common_start(last, low), len(last))
        last = high

    def runs(batches):
        held, n = [], 0
        for batch in batches:
            for start in range(0, len(batch), 1024):
                held.append(batch.slice(start, 1024))
                n += len(held[-1]["turns"].flatten())
                if n >= RUN_TURNS:
                    yield pa.Table.from_batches(held).combine_chunks()
                    held, n = [], 0
        if held and sum(map(len, held)):
            yield pa.Table.from_batches(held).combine_chunks()

    def walked(batches):
        last = None
        for run in runs(batches):
            column = lambda name: run[name].combine_chunks()
            flat = lambda name: column(name).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            turns, lengths = flat("turns"), flat("lengths")
            bounds = np.concatenate([[0], np.cumsum(column("turns").value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
            joint = joints[run["part"][0].as_py()] if last is None else (common_start(last, turns[: bounds[1]]), len(last))
            figures = run_figures(turns, lengths, bounds, run["copies"].to_numpy(), run["first"].to_numpy(), *joint)
            last = turns[bounds[-2] :]
            at = figures.pop("ends")
            ending, ended = np.zeros(len(figures["node"]), np.int64), np.zeros(len(figures["node"]), bool)
            ending[at], ended[at] = run["ending"].to_numpy(), True
            yield pa.RecordBatch.from_pydict(figures | {"ending": pa.array(ending, mask=~ended)})

    names = ["node", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ending"]
    parts = ordered.mapInArrow(walked, ", ".join(f"{name} bigint" for name in names))
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    # A name is a hash, so a node is told apart by its parent's name and its depth as well.
    nodes = checkpointed(parts.groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ending").alias("ending")))
    above = nodes.select(F.col("node").alias("parent"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.join(above, ["parent", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ending"
    )
    return tree, told.select("conv_id", "ending")


def ending_digests(members: DataFrame) -> DataFrame:
    """For each ending the SHA-256 of its conv_ids in order, with commas between: ending, ends_sha256.

    Numbers are joined into texts span by span first, so the one task that has
    to hash an ending's conversations in order reads few rows.
    """

    def hashed(batches):
        ending, digest = None, None
        for batch in batches:
            done = []
            for name, numbers in zip(batch["ending"].to_pylist(), batch["numbers"].to_pylist()):
                if name == ending and digest:
                    digest.update(b",")
                else:
                    if digest:
                        done.append((ending, digest.hexdigest()))
                    ending, digest = name, hashlib.sha256()
                digest.update(numbers.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], names=["ending", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([ending], pa.int64()), pa.array([digest.hexdigest()])], names=["ending", "ends_sha256"])

    span = F.floor(F.col("conv_id") / SPAN)
    joined = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    spans = members.groupBy("ending", span.alias("span")).agg(joined.alias("numbers"))
    return spans.repartition("ending").sortWithinPartitions("ending", "span").mapInArrow(hashed, "ending bigint, ends_sha256 string")


def described_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The first table of ``prefix_tree``, with the digest of each beginning's ends in place of ``ending``."""
    tree, members = prefix_tree(turns, conversations)
    nobody = F.sha2(F.lit("").cast("binary"), 256)
    return tree.join(ending_digests(members), "ending", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nobody)).drop("ending")
