"""Spelling variants: words one edit apart, found by sorting the rotations of all words.

A word is marked with a terminator at its end and turned, so that each of its
places comes last once. Words that differ in one replaced character then agree
in all of a rotation but its last character. A word that lacks the character
is that shared beginning itself. So each word enters the sorted list with its
whole rotations and with those that skip their last character, and neighbours
are what lies together. Such a group has one word for each character of the
alphabet at most, however common the words are.

A rotation is stored as its beginning and a hash of all of it, so a very long
word costs no more than its length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthfeed.llm.shared import checkpointed
from depthfeed.llm.words import LOWER, mixed, slices

MIN_LENGTH, MIN_COUNT = 5, 3
#: A word is a variant of one that is so many times as frequent.
FACTOR = 2
#: Characters of a rotation that are kept for its place in the order.
HEAD = 16
#: Text whose words are counted at once, in bytes.
COUNTED_BYTES = 1 << 23
TERMINATOR = "$"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def letters(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to a-z, A-Z or U+00C0 to U+00FF."""
    lower = LOWER[data]
    found = (lower >= 0x61) & (lower <= 0x7A) | (data == 0xC3)
    found[1:] |= data[:-1] == 0xC3
    return found


def text_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes with a space before, between and behind them, and where runs of letters start and end."""
    joined = " " + " ".join(pc.fill_null(texts, "").to_pylist()) + " "
    data = np.frombuffer(joined.encode("utf-8", "surrogatepass"), np.uint8)
    edges = np.flatnonzero(np.diff(letters(data).view(np.int8))) + 1
    return data, edges[::2], edges[1::2]


def _word_array(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(LOWER[data[letters(data)]]))


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """How often each word stands in all texts: word, n."""

    def counted(batches):
        for batch in slices(batches, size=COUNTED_BYTES):
            words = _word_array(*text_runs(batch["text"]))
            found = words.filter(pc.greater_equal(pc.utf8_length(words), min_length)).value_counts()
            yield pa.RecordBatch.from_arrays([found.field("values").cast(pa.string()), found.field("counts")], names=["word", "n"])

    return docs.select("text").mapInArrow(counted, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def rotations(words: list[str]):
    """Of each word all rotations, whole and without their last character.

    Returns the number of the word, the beginning and the hash of each entry,
    and whether a character was skipped: 0 for whole rotations, 2 where the
    word has the same character once more just before (leaving out either
    gives the same word), else 1.
    """
    marked = [word + TERMINATOR for word in words]
    sizes = np.array([len(m) for m in marked])
    points = np.frombuffer("".join(m + m for m in marked).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    powers = lambda base: np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(len(points), base, np.uint64))])
    up, down = powers(_BASE), powers(_INVERSE)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((points + np.uint64(1)) * up[:-1], dtype=np.uint64)])
    hashed = lambda start, end: mixed((sums[end] - sums[start]) * down[start])
    begin = 2 * (np.cumsum(sizes) - sizes)
    word = np.repeat(np.arange(len(words)), sizes)
    turn = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    start = begin[word] + turn
    end = start + sizes[word]
    # The first rotation ends with the terminator, which is no character to skip.
    cut = turn > 0
    heads = [(m + m)[i : i + min(HEAD, len(m))] for m in marked for i in range(len(m))]
    short = [(m + m)[i : i + min(HEAD, len(m) - 1)] for m in marked for i in range(1, len(m))]
    last = end[cut] - 1
    again = (turn[cut] > 1) & (points[last] == points[last - 1])
    return (
        np.concatenate([word, word[cut]]), heads + short,
        np.concatenate([hashed(start, end), hashed(start[cut], last)]),
        np.concatenate([np.zeros(len(word), np.int32), 1 + again.astype(np.int32)]),
    )


def near_in_groups(group: np.ndarray, number: np.ndarray, n: np.ndarray, skipped: np.ndarray):
    """For entries with their group: number, how many others are near, and the n and number of the most frequent of them."""
    order = np.lexsort((number, -n, group))
    group, number, n, skipped = group[order], number[order], n[order], skipped[order]
    first = np.concatenate([[True], group[1:] != group[:-1]])
    at = np.cumsum(first) - 1
    start = np.flatnonzero(first)
    size = np.bincount(at)
    # Words that differ in one character meet once; a missing character is counted for one of equal neighbours only.
    whole, once = np.bincount(at, skipped == 0).astype(np.int64), np.bincount(at, skipped == 1).astype(np.int64)
    near = np.where(skipped == 0, once[at], (size - whole)[at] - 1 + whole[at] * (skipped == 1))
    best = np.where(first, np.minimum(start[at] + 1, len(n) - 1), start[at])
    some = size[at] > 1
    return number[some], near[some], n[best][some], number[best][some]


def _near(words: DataFrame) -> DataFrame:
    """Of each word with near ones how many they are, and the most frequent: number, n_near, best_n, best."""

    def turned(batches):
        for batch in slices(batches, "word", 1 << 18):
            word, heads, prefix, skipped = rotations(batch["word"].to_pylist())
            numbers, counts = (batch[c].to_numpy()[word] for c in ("number", "n"))
            for i in range(0, len(word), 1 << 16):
                part = slice(i, i + (1 << 16))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(heads[part], pa.string()), pa.array(prefix[part].view(np.int64)), pa.array(numbers[part]), pa.array(counts[part]),
                     pa.array(skipped[part])], names=["head", "prefix", "number", "n", "skipped"],
                )

    def scanned(batches):
        held = None
        for batch in batches:
            columns = [batch[c].to_numpy() for c in ("prefix", "number", "n", "skipped")]
            if held is not None:
                columns = [np.concatenate(pair) for pair in zip(held, columns)]
            if not len(columns[0]):
                continue
            # The last group may go on in the next batch.
            changes = np.flatnonzero(np.diff(columns[0])) + 1
            whole = int(changes[-1]) if len(changes) else 0
            held = [c[whole:] for c in columns]
            if whole:
                yield found([c[:whole] for c in columns])
        if held is not None:
            yield found(held)

    def found(columns):
        group = np.concatenate([[0], np.cumsum(np.diff(columns[0]) != 0)])
        return pa.RecordBatch.from_arrays([pa.array(c) for c in near_in_groups(group, *columns[1:])], names=["number", "n_near", "n", "near"])

    entries = words.select("word", "number", "n").mapInArrow(turned, "head string, prefix bigint, number bigint, n bigint, skipped int")
    ordered = entries.repartitionByRange("head", "prefix").sortWithinPartitions("head", "prefix")
    near = ordered.mapInArrow(scanned, "number bigint, n_near bigint, n bigint, near bigint")
    # The most frequent, and of equals the one that comes first.
    best = F.max(F.struct("n", (-F.col("near")).alias("turned"))).alias("best")
    return near.groupBy("number").agg(F.sum("n_near").alias("n_near"), best).select(
        "number", "n_near", F.col("best.n").alias("best_n"), (-F.col("best.turned")).alias("best")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """The end of the chain that starts at each word: number, root. ``forms`` has number and form.

    Every step at least doubles the frequency, so chains are short and have no loops; each round halves them.
    """
    steps = checkpointed(forms.select("number", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("number").alias("root"), F.col("root").alias("next"))
        longer = checkpointed(steps.join(further, "root", "left").select("number", F.coalesce("next", "root").alias("root"), "next"))
        steps = longer.select("number", "root")
        if longer.where("next is not null").isEmpty():
            return steps


def spelling_variants(docs: DataFrame, min_count: int = MIN_COUNT, factor: int = FACTOR) -> DataFrame:
    """The words of all texts, each with the more frequent word that it may be a variant of.

    Words are runs of a-z, A-Z and U+00C0 to U+00FF with A-Z in lower case,
    of at least MIN_LENGTH characters and ``min_count`` occurrences. Two are
    near if one inserted, missing or replaced character makes them equal.
    Result: word; form, its most frequent near word (of equals, the first in
    code-point order) if that is at least ``factor`` times as frequent, else
    null; root, the last word that following the forms leads to; n; n_near,
    how many near words there are; form_n, the form's frequency. Null and empty
    texts have no words; repeated rows count again.
    """
    frequent = word_counts(docs).where(F.col("n") >= min_count)
    # Numbers rise with the words.
    words = checkpointed(frequent.repartitionByRange("word").sortWithinPartitions("word").withColumn("number", F.monotonically_increasing_id()))
    near = checkpointed(_near(words))
    forms = words.join(near, "number", "left").withColumn("form", F.when(F.col("best_n") >= factor * F.col("n"), F.col("best")))
    forms = checkpointed(forms.select("number", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form"))
    named = lambda name, *more: words.select(F.col("number").alias(name), F.col("word").alias(f"{name}_word"), *more)
    roots = _roots(forms.where("form is not null"))
    return (
        forms.join(roots, "number", "left").join(named("form", F.col("n").alias("form_n")), "form", "left").join(named("root"), "root", "left")
        .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
    )
