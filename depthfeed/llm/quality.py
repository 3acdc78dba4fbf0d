"""Quality classifier: a support vector machine over naive Bayes features.

Words, runs of punctuation and pairs of both count once for each text that
has them; so does a word said twice or three times in a row, whatever the
word. Each of these features is scaled by how much more often good texts have it than bad
ones, on a logarithmic scale, and a linear separator with hinge loss is fitted
to the scaled features by dual coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthfeed.llm import words

#: Features are hashed to so many bits.
BITS = 18
#: The most labelled rows that the model learns from. They are chosen by a hash of their id.
TRAINING_ROWS = 10_000
#: One in so many training rows only relates margins to probabilities.
CALIBRATION = 5
ROUNDS, COST = 10, 1.0
#: Texts of at least this score are good.
GOOD = 0.3
#: What stands for a word that comes twice, and three times, in a row.
TWICE, THRICE = words.mixed(np.array([2, 3], np.uint64))
#: Runs of letters and digits of either case, and runs of other characters but white space.
KINDS = np.where(words.SPACE, 0, np.where(words.ALPHANUMERIC[words.LOWER], 1, 2))


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The features of texts as pairs (text, feature), in order of the texts and without repeats."""
    cut = words.cut(texts, KINDS, lower=False)
    single, text = cut.hashes(), cut.text_of
    together = text[1:] == text[:-1]
    pair = words.mixed(single[:-1] * np.uint64(3) + single[1:])[together]
    again = (single[1:] == single[:-1]) & together
    twice, thrice = text[1:][again], text[2:][again[1:] & again[:-1]]
    hashes = np.concatenate([single, pair, np.full(len(twice), TWICE), np.full(len(thrice), THRICE)])
    feature = (hashes >> np.uint64(64 - BITS)).astype(np.int64)
    found = np.unique(np.concatenate([text, text[1:][together], twice, thrice]) << BITS | feature)
    return found >> BITS, found & ((1 << BITS) - 1)


@dataclass
class Model:
    weights: np.ndarray
    bias: float
    #: Slope and height of the logistic curve from margins to scores.
    slope: float = 1.0
    height: float = 0.0

    def margins(self, text: np.ndarray, feature: np.ndarray, n_texts: int) -> np.ndarray:
        size = np.bincount(text, minlength=n_texts)
        return np.bincount(text, self.weights[feature], n_texts) / np.sqrt(np.maximum(size, 1)) + self.bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        margins = self.margins(*features(texts), len(texts))
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.height, -30, 30)))


def fit(rows: list[np.ndarray], good: np.ndarray) -> Model:
    """A model for texts with the given features, ``good`` or not."""
    if good.all() or not good.any():
        # Nothing to tell apart: every text gets the share of good ones, or one half if there are none at all.
        share = (good.sum() + 1) / (len(good) + 2)
        return Model(np.zeros(1 << BITS), 0.0, 0.0, float(np.log(share / (1 - share))))
    learn = np.arange(len(rows)) % CALIBRATION > 0
    if len(set(good[learn])) < 2 or len(set(good[~learn])) < 2:
        learn = np.ones(len(rows), bool)
    count = lambda chosen: 1.0 + np.bincount(np.concatenate([rows[i] for i in np.flatnonzero(chosen & learn)]), minlength=1 << BITS)
    with_good, with_bad = count(good), count(~good)
    ratio = np.log(with_good / with_good.sum()) - np.log(with_bad / with_bad.sum())
    weights, bias = _separate([rows[i] for i in np.flatnonzero(learn)], np.where(good, 1.0, -1.0)[learn], ratio)
    model = Model(weights * ratio, bias)
    check = np.flatnonzero(~learn) if not learn.all() else np.arange(len(rows))
    text = np.repeat(np.arange(len(check)), [len(rows[i]) for i in check])
    margins = model.margins(text, np.concatenate([rows[i] for i in check]), len(check))
    model.slope, model.height = _logistic(margins, good[check])
    return model


def _separate(rows, sign, ratio):
    """Dual coordinate descent: each step moves one row's multiplier to its best value between 0 and COST."""
    weights, bias, multiplier = np.zeros(len(ratio)), 0.0, np.zeros(len(rows))
    values = [ratio[row] / np.sqrt(max(1, len(row))) for row in rows]
    length = np.array([value @ value + 1 for value in values])
    order = np.random.default_rng(0)
    for _ in range(ROUNDS):
        for i in order.permutation(len(rows)):
            slack = 1 - sign[i] * (weights[rows[i]] @ values[i] + bias)
            new = min(max(multiplier[i] + slack / length[i], 0.0), COST)
            if step := (new - multiplier[i]) * sign[i]:
                weights[rows[i]] += step * values[i]
                bias += step
                multiplier[i] = new
    return weights, bias


def _logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """The curve 1 / (1 + exp(-slope * margin - height)) closest to the outcomes, by Newton's method."""
    n_good = good.sum()
    # Outcomes a little inside 0 and 1 keep the curve finite where margins separate all rows.
    goal = np.where(good, (n_good + 1) / (n_good + 2), 1 / (len(good) - n_good + 2))
    inputs, line = np.stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(line @ inputs, -30, 30)))
        curvature = (inputs * (p * (1 - p))) @ inputs.T + 1e-6 * np.eye(2)
        step = np.linalg.solve(curvature, inputs @ (goal - p) - 1e-6 * line)
        line = line + step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
    return float(line[0]), float(line[1])


def train(docs: DataFrame, labels: DataFrame, learn: Column) -> Model:
    """A model of ``labels.quality`` from labelled documents where ``learn`` (an expression over doc_id) holds.

    An id with several labels has the lowest, one with several texts is learned
    from one of them, whatever the order of the rows. Labels other than 0 and 1
    are left out.
    """
    known = labels.where(F.col("quality").isin(0, 1) & learn).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    # At most TRAINING_ROWS ids, so they can go to every task.
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    texts = found.groupBy("doc_id", "quality").agg(F.min_by("text", F.xxhash64("text")).alias("text"))

    def featured(batches):
        for batch in words.slices(batches):
            text, feature = features(batch["text"])
            offsets = np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32)
            found = pa.ListArray.from_arrays(pa.array(offsets), pa.array(feature.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["quality"], found], names=["doc_id", "quality", "features"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = texts.mapInArrow(featured, f"doc_id {id_type}, quality int, features array<int>").toArrow()
    rows = rows.take(pc.sort_indices(rows, sort_keys=[("doc_id", "ascending")]))
    found = [row.values.to_numpy() for row in rows["features"]]
    return fit(found, rows["quality"].to_numpy().astype(bool))


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """The score of each row's text: doc_id, score (0 to 1), predicted (1 if good). Null texts count as empty."""

    def score(batches):
        for batch in words.slices(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.scores(batch["text"]))], names=["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double").withColumn(
        "predicted", (F.col("score") >= GOOD).cast("int")
    )


def only_good(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` whose texts are good, with all their columns."""

    def choose(batches):
        for batch in words.slices(batches):
            yield batch.filter(pa.array(model.scores(batch["text"]) >= GOOD))

    return docs.mapInArrow(choose, docs.schema)
