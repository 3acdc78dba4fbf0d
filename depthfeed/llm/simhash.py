"""SimHash near-duplicates: group texts whose fingerprints differ in few bits.

Fingerprints are the leaves of a binary trie. Two leaves are compared by
walking down from the root with both at once: each level where the paths part
costs one bit, and a pair of nodes is given up once it costs more than
allowed, with all leaves below. The walk is shared out in two steps. First the
trie is cut into subtrees of limited size, and each fingerprint is sent to all
subtrees that it may still reach at the allowed cost. Then each task walks one
subtree against what it was sent.

Copies share a fingerprint and are walked once. Tasks return links that join
up what they found close, not every pair, so a large group of near copies
gives as many links as it has fingerprints.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthfeed.llm.components import connected_components
from depthfeed.llm.rows import identified, keep_one
from depthfeed.llm.shared import checkpointed
from depthfeed.llm.words import slices

SHINGLE, MAX_BITS = 3, 2
#: xxHash's seed, the one that Spark's xxhash64 uses.
SEED = 42
#: A subtree is cut further, four levels at a time, while it holds more fingerprints than this ...
SUBTREE = 1 << 14
#: ... or this part of all, which bounds the number of subtrees that every task has to know.
MOST_SUBTREES = 1 << 15
STEP = 4
#: Shingles whose bits are counted at once, and node pairs that are walked at once.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Each bit is the one that most of the text's shingle hashes have; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    # On bytes, lower() and split() know ASCII letters and white space only.
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    grams = map(b" ".join, zip(*(tokens[i:] for i in range(shingle)))) if len(tokens) >= shingle else [b" ".join(tokens)]
    hashes = np.fromiter((xxh64_intdigest(gram, SEED) for gram in grams), ">u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), BLOCK):
        block = hashes[start : start + BLOCK]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def close_pairs(home: np.ndarray, guests: np.ndarray, max_bits: int):
    """Positions (i, j) of fingerprints in ``home`` and ``guests`` that differ in at most ``max_bits`` bits.

    Both are sorted and without repeats. ``guests`` may be ``home`` itself; each pair then comes once.
    """
    own = guests is home
    start = lambda *values: [np.array([v]) for v in values]
    # Node pairs: the range of leaves below each node, the level, and the bits that differ so far.
    waiting = [(0, start(0, len(home), 0, len(guests), 0))] if len(home) and len(guests) else []
    while waiting:
        level, pairs = waiting.pop()
        if len(pairs[0]) > BLOCK:
            half = len(pairs[0]) // 2
            waiting += [(level, [x[:half] for x in pairs]), (level, [x[half:] for x in pairs])]
            continue
        a, a_end, b, b_end, bits = pairs
        # Single leaves need no further levels: count what differs in all their bits.
        single = (a_end - a == 1) & (b_end - b == 1)
        i, j = a[single], b[single]
        near = np.bitwise_count(home[i] ^ guests[j]) <= max_bits
        near &= ~(own & (i == j))
        if near.any():
            yield i[near], j[near]
        a, a_end, b, b_end, bits = (x[~single] for x in pairs)
        if not len(a):
            continue
        shift = np.uint64(63 - level)
        middle = lambda leaves, x, end: np.clip(np.searchsorted(leaves, (leaves[x] >> shift | np.uint64(1)) << shift), x, end)
        a_mid, b_mid = middle(home, a, a_end), middle(guests, b, b_end)
        same_node = own & (a == b)
        children = [
            (a, a_mid, b, b_mid, bits, True),
            (a_mid, a_end, b_mid, b_end, bits, True),
            (a, a_mid, b_mid, b_end, bits + 1, True),
            (a_mid, a_end, b, b_mid, bits + 1, ~same_node),
        ]
        kept = [(x[4] <= max_bits) & (x[0] < x[1]) & (x[2] < x[3]) & x[5] for x in children]
        waiting.append((level + 1, [np.concatenate([x[k][m] for x, m in zip(children, kept)]) for k in range(5)]))
        if not len(waiting[-1][1][0]):
            waiting.pop()


def join_up(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``root`` gives each item the smallest known item of its group; merge the groups of i and j."""
    while True:
        low, high = np.minimum(root[i], root[j]), np.maximum(root[i], root[j])
        apart = low != high
        if not apart.any():
            return root
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(root, up := root[root]):
            root = up


def cut_trie(prints: DataFrame) -> dict[int, list[int]]:
    """Where the trie of all fingerprints is cut: for each depth, the subtrees that are cut further."""
    limit = max(SUBTREE, prints.count() // MOST_SUBTREES)
    crowded, depth = {0: [0]}, 0
    while crowded[depth] and depth < 64 - STEP:
        # Only what lies in crowded subtrees is counted on the next level.
        depth += STEP
        prefix = F.shiftrightunsigned("print", 64 - depth)
        above = F.shiftrightunsigned("print", 64 - depth + STEP) if depth > STEP else F.lit(0)
        inside = prints.where(above.isin(crowded[depth - STEP]))
        counts = inside.groupBy(prefix.alias("prefix")).count().where(F.col("count") > limit)
        crowded[depth] = [row["prefix"] for row in counts.collect()]
    return crowded


def linked_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` bits of each other.

    ``prints`` has the column print, without repeats.
    """
    crowded = {depth: np.array(nodes, np.int64) for depth, nodes in cut_trie(prints).items()}

    def visits(batches):
        """Send fingerprints home, and to the subtrees before their own where they may have neighbours."""
        for batch in batches:
            leaves = batch["print"].to_numpy(zero_copy_only=False).view(np.uint64)
            row = np.arange(len(leaves))
            node, bits = np.zeros(len(leaves), np.int64), np.zeros(len(leaves), np.int64)
            for depth in sorted(crowded):
                own = (leaves[row] >> np.uint64(64 - depth)).astype(np.int64) if depth else node
                further = np.isin(node, crowded[depth])
                arrived = ~further & (node <= own)
                # A one before the prefix keeps subtrees of different depths apart.
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(node[arrived] + (1 << depth)),
                        batch["print"].take(pa.array(row[arrived])),
                        pa.array((node == own)[arrived]),
                    ],
                    names=["subtree", "print", "home"],
                )
                row, node, bits = row[further], node[further], bits[further]
                if not len(row):
                    break
                part = (leaves[row] >> np.uint64(64 - depth - STEP)).astype(np.int64) & ((1 << STEP) - 1)
                differ = np.bitwise_count(part[:, None] ^ np.arange(1 << STEP)) + bits[:, None]
                at, child = np.nonzero(differ <= max_bits)
                row, node, bits = row[at], node[at] << STEP | child, differ[at, child].astype(np.int64)

    def walk(visitors: pd.DataFrame) -> pd.DataFrame:
        at_home = visitors["home"].to_numpy(bool)
        leaves = visitors["print"].to_numpy(np.int64).view(np.uint64)
        home, guests = np.sort(leaves[at_home]), np.sort(leaves[~at_home])
        every, root = np.concatenate([home, guests]), np.arange(len(leaves))
        for i, j in close_pairs(home, home, max_bits):
            root = join_up(root, i, j)
        for i, j in close_pairs(home, guests, max_bits):
            root = join_up(root, i, j + len(home))
        linked = root != np.arange(len(root))
        return pd.DataFrame({"a": every[linked].view(np.int64), "b": every[root[linked]].view(np.int64)})

    sent = prints.select("print").mapInArrow(visits, "subtree bigint, print bigint, home boolean")
    return sent.groupBy("subtree").applyInPandas(walk, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """The group of near copies that each row of ``docs`` belongs to.

    Result: doc_id, text_hash, fingerprint (16 hex digits), component_id (the
    smallest doc_id of the group), component (a fingerprint that names the
    group). Texts belong together if a chain of fingerprints links them, each
    step at most ``max_bits`` bits. Null and empty texts have fingerprint 0.
    Rows without a doc_id belong to groups but don't name them.
    """

    def printed(batches):
        for batch in slices(batches):
            prints = np.array([fingerprint(text, shingle) for text in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(prints.view(np.int64))], names=["doc_id", "text_hash", "print"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, text_hash bigint, print bigint"
    texts = checkpointed(identified(docs).mapInArrow(printed, schema))
    prints = checkpointed(texts.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    components = connected_components(linked_prints(prints, max_bits)).withColumnRenamed("item", "print")
    joined = prints.join(components, "print", "left").withColumn("component", F.coalesce("component", "print"))
    names = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = joined.join(names, "component").select("print", "component", "component_id")
    return texts.join(groups, "print").select(
        "doc_id", "text_hash", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id", "component"
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one document of each group of near copies: the one with the smallest doc_id."""
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("best")
    return keep_one(docs, near_duplicates(docs).groupBy("component").agg(best).select("best.doc_id", "best.text_hash"))
