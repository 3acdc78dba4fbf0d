"""Benchmark decontamination: find test items in training texts with a positional index.

The index keeps, for runs of documents called segments, the places of every
word. To find a phrase, the places of its rarest word are shifted to where the
phrase would begin, and those of its other words, from rare to common, strike
out what doesn't fit. Most phrases so end after one or two short lists. The
index is written once and serves any number of searches.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthfeed.llm import words
from depthfeed.llm.rows import drop, identified
from depthfeed.llm.shared import written

#: Words of a window. Shorter items are one window.
WINDOW = 13
#: How far each word of a window may stand from its place in a near match.
NEAR = 2
#: Text that is indexed as one segment, in bytes.
SEGMENT = 4 << 20
#: Words of test items that are searched for at once; more are searched in turns.
MOST_WORDS = 200_000
COLUMNS = ["term", "places", "row", "doc_id", "text_hash", "first", "n_words"]


def build_index(docs: DataFrame) -> DataFrame:
    """The positional index of all texts, written to the shared folder.

    Two kinds of rows: words have segment, term (a hash of the word) and
    places (32-bit word positions in the segment, ascending); documents have
    segment, row (their number in the segment), doc_id, text_hash, first (the
    place of their first word) and n_words.
    """

    def postings(batches):
        for number, batch in enumerate(words.slices(batches, size=SEGMENT)):
            segment = TaskContext.get().partitionId() << 32 | number
            cut = words.cut(batch["text"])
            terms = cut.hashes()
            order = np.argsort(terms, kind="stable").astype(np.int32)
            terms = terms[order]
            bounds = np.append(np.flatnonzero(np.diff(terms, prepend=~terms[:1])), len(terms))
            n = len(bounds) - 1
            places = pa.Array.from_buffers(
                pa.binary(), n, [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(order)]
            )
            of_words = {"term": pa.array(terms[bounds[:-1]].view(np.int64)), "places": places}
            of_texts = {
                "row": pa.array(np.arange(len(batch))), "doc_id": batch["doc_id"], "text_hash": batch["text_hash"],
                "first": pa.array(cut.first[:-1], pa.int64()), "n_words": pa.array(cut.counts, pa.int64()),
            }
            for columns, empty in ((of_words, of_texts), (of_texts, of_words)):
                n = len(next(iter(columns.values())))
                columns = columns | {name: pa.nulls(n, column.type) for name, column in empty.items()}
                yield pa.RecordBatch.from_pydict({"segment": pa.array(np.full(n, segment))} | {c: columns[c] for c in COLUMNS})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"segment bigint, term bigint, places binary, row bigint, doc_id {id_type}, text_hash bigint, first bigint, n_words bigint"
    return written(identified(docs).mapInArrow(postings, schema), "word-index")


@dataclass
class Phrases:
    """Windows to search for: their words as terms, and the items they come from."""

    windows: dict[tuple[int, ...], set[int]] = field(default_factory=lambda: defaultdict(set))
    items: list[str] = field(default_factory=list)

    def add(self, item_id: str, terms: np.ndarray) -> None:
        self.items.append(item_id)
        for start in range(max(1, len(terms) - WINDOW + 1)):
            if window := tuple(terms[start : start + WINDOW].tolist()):
                self.windows[window].add(len(self.items) - 1)

    def by_rarest(self, frequency: dict[int, int]) -> dict[int, list]:
        """Windows by their rarest word, each with its (term, offset) pairs from rare to common."""
        found = defaultdict(list)
        for window, items in self.windows.items():
            order = sorted(range(len(window)), key=lambda at: (frequency.get(window[at], 0), at))
            if window[order[0]] in frequency:
                found[window[order[0]]].append(([(window[at], at) for at in order], sorted(items)))
        return dict(found)


def _phrases(items: DataFrame):
    """The items in runs of at most MOST_WORDS words, or one item."""
    phrases, size = Phrases(), 0
    for row in items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"), "text").toLocalIterator():
        cut = words.cut(pa.array([row["text"]], pa.string()))
        terms = cut.hashes().view(np.int64)
        if phrases.items and size + len(terms) > MOST_WORDS:
            yield phrases
            phrases, size = Phrases(), 0
        phrases.add(row["item_id"], terms)
        size += len(terms)
    yield phrases


def search(index: DataFrame, items: DataFrame) -> DataFrame:
    """Where windows of the items stand in the indexed texts.

    Result, one row for each indexed row: doc_id, text_hash, n_words, spans
    (first and last word of each stretch that exact windows cover), items (ids
    with an exact window), near_items (ids with a window whose words all stand
    within NEAR places of theirs, those of exact windows included). Ids come
    as sorted strings, a missing one as ``null``. Items without words are
    nowhere. More than MOST_WORDS words of items are searched for in turns.
    """
    parts = [_search(index, phrases) for phrases in _phrases(items)]
    if len(parts) == 1:
        return parts[0]
    spans = F.array_sort(F.flatten(F.collect_list("spans")))
    ids = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
    merged = reduce(DataFrame.unionByName, parts).groupBy("segment", "row", "doc_id", "text_hash", "n_words")
    found = merged.agg(spans.alias("spans"), ids("items"), ids("near_items"))
    # Stretches that touch or overlap become one.
    join = lambda done, span: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["last"] + 1 >= span["first"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["first"].alias("first"), F.greatest(F.element_at(done, -1)["last"], span["last"]).alias("last")))),
    ).otherwise(F.concat(done, F.array(span)))
    return found.withColumn("spans", F.aggregate("spans", F.array().cast("array<struct<first:bigint,last:bigint>>"), join))


def matches(lists: dict[int, np.ndarray], window: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Where a window begins, near matches included, and which of these are exact.

    ``window`` has (term, offset) pairs, the rarest first.
    """
    (term, at), *others = window
    starts = lists[term].astype(np.int64) - at
    exact = np.ones(len(starts), bool)
    for term, at in others:
        places = lists.get(term, lists[window[0][0]][:0])
        follows = np.append(places, np.int32(2**31 - 1))
        near = follows[np.searchsorted(places, starts + at - NEAR)] <= starts + at + NEAR
        starts, exact = starts[near], exact[near]
        if not len(starts):
            break
        exact &= follows[np.searchsorted(places, starts + at)] == starts + at
    return starts, exact


def _search(index: DataFrame, phrases: Phrases) -> DataFrame:
    terms = sorted({term for window in phrases.windows for term in window})
    wanted = index.sparkSession.createDataFrame([(term, True) for term in terms], "term bigint, wanted boolean")
    # Of the words only those of the items are read further: MOST_WORDS at most, so they can go to every task.
    needed = index.join(F.broadcast(wanted), "term", "left").where("wanted or term is null")
    counts = needed.where("wanted").groupBy("term").agg(F.sum(F.octet_length("places")).alias("n")).collect()
    windows, names = phrases.by_rarest({row["term"]: row["n"] for row in counts}), phrases.items

    def search_segment(segment: pa.Table) -> pa.Table:
        of_words = segment.filter(pc.is_valid(segment["term"]))
        lists = {t: np.frombuffer(p, np.int32) for t, p in zip(of_words["term"].to_pylist(), of_words["places"].to_pylist())}
        docs = segment.filter(pc.is_null(segment["term"])).sort_by("row")
        first, n_words = docs["first"].to_numpy(), docs["n_words"].to_numpy()
        covered = np.zeros(int(n_words.sum()) + 1, np.int64)
        items, near_items = defaultdict(set), defaultdict(set)
        for rarest in windows.keys() & lists.keys():
            for window, owners in windows[rarest]:
                starts, exact = matches(lists, window)
                doc = np.searchsorted(first, starts, side="right") - 1
                inside = (starts >= 0) & (starts + len(window) <= (first + n_words)[doc])
                for found, chosen in ((near_items, inside), (items, inside & exact)):
                    for d in np.unique(doc[chosen]).tolist():
                        found[d].update(owners)
                starts = starts[inside & exact]
                covered[starts] += 1
                covered[starts + len(window)] -= 1
        covered = np.cumsum(covered) > 0
        spans = []
        for d, (start, n) in enumerate(zip(first.tolist(), n_words.tolist())):
            edges = np.flatnonzero(np.diff(covered[start : start + n], prepend=False, append=False)).tolist() if d in items else []
            spans.append([{"first": a, "last": b - 1} for a, b in zip(edges[::2], edges[1::2])])
        spans = pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))
        ids = lambda found: pa.array([sorted({names[i] for i in found.get(d, ())}) for d in range(len(docs))], pa.list_(pa.string()))
        docs = docs.select(["segment", "row", "doc_id", "text_hash", "n_words"])
        return docs.append_column("spans", spans).append_column("items", ids(items)).append_column("near_items", ids(near_items))

    id_type = index.schema["doc_id"].dataType.simpleString()
    return needed.drop("wanted").groupBy("segment").applyInArrow(
        search_segment,
        f"segment bigint, row bigint, doc_id {id_type}, text_hash bigint, n_words bigint, "
        "spans array<struct<first:bigint,last:bigint>>, items array<string>, near_items array<string>",
    )


def contamination(docs: DataFrame, items: DataFrame, share: float = 0.05) -> DataFrame:
    """How much of each text comes from the items, one row for each row of ``docs``.

    Result: doc_id, n_words, n_hit (words inside exact windows), n_items,
    items_sha256 (of the sorted ids, comma-joined), contaminated (at least
    ``share`` of the words are hit, and one at least), n_near_items, text_hash.
    """
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["last"] - span["first"] + 1)
    found = search(build_index(docs), items).withColumn("n_hit", n_hit)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * share)).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"), "text_hash",
    )


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated by the items."""
    return drop(docs, contamination(docs, items).where("contaminated"))
