"""Language identification of texts that may mix languages.

Each word gets a score for each language from the letter triples it is made
of. The script of a word narrows the languages that come into question. The
best sequence of languages for the whole text is then found with a penalty for
each switch, so single borrowed words stay in the language around them while
longer passages are labelled on their own.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depthfeed.llm import words

#: Letter triples are hashed to so many bits.
BITS = 16
#: What a switch of language costs, in natural logarithms of likelihood.
SWITCH = 12.0
#: A language comes into question for a script that this share of its words has.
SCRIPT_SHARE = 0.01
#: A language is written in a script that this share of its words has. Fewer may be names, quotations or signs.
WRITTEN_SHARE = 0.1
UNKNOWN = "und"

#: Scripts by the first byte of a character in UTF-8.
SCRIPTS = {
    "Latin": [*range(0x61, 0x7B), *range(0xC3, 0xCB)],
    "Greek": [0xCD, 0xCE, 0xCF],
    "Cyrillic": [0xD0, 0xD1, 0xD2, 0xD3],
    "Hebrew": [0xD6, 0xD7],
    "Arabic": [0xD8, 0xD9, 0xDA, 0xDB],
    "South Asian": [0xE0],
    "East Asian": [*range(0xE3, 0xEE)],
}
SCRIPT_OF = np.full(256, len(SCRIPTS), np.int64)
for _number, _first in enumerate(SCRIPTS.values()):
    SCRIPT_OF[_first] = _number
N_SCRIPTS = len(SCRIPTS) + 1
LETTERS = words.ALPHANUMERIC & ~((np.arange(256) >= 0x30) & (np.arange(256) <= 0x39))
#: Bytes that begin a letter or a sign outside ASCII, and the bytes of such a character.
BEGINS = LETTERS & ((np.arange(256) < 0x80) | (np.arange(256) >= 0xC0))
WIDTH = 1 + np.searchsorted([0xC0, 0xE0, 0xF0], np.arange(256), side="right")


def _triples(cut: words.Words) -> np.ndarray:
    """For each byte of the texts, the triple around it. Word boundaries count as spaces."""
    data = np.where(LETTERS[cut.data], cut.data, 0x20).astype(np.uint32)
    padded = np.concatenate([data[:1], data, data[-1:]])
    return (((padded[:-2] << 16) | (padded[1:-1] << 8) | padded[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)


@dataclass
class Model:
    languages: list[str]
    #: Logarithms of how likely each triple is in each language: triples x languages.
    triples: np.ndarray
    #: Which languages come into question for each script: scripts x languages.
    candidates: np.ndarray
    #: Scripts that some language is written in; all, where no language is known.
    written: np.ndarray

    def word_scores(self, cut: words.Words) -> np.ndarray:
        """words x languages."""
        sums = np.zeros((len(cut.data) + 1, len(self.languages)))
        np.cumsum(self.triples[_triples(cut)], axis=0, out=sums[1:])
        possible = self.candidates[SCRIPT_OF[cut.data[cut.starts]]]
        return np.where(possible, sums[cut.ends] - sums[cut.starts], -1e6)


def best_languages(scores: np.ndarray, first: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The language of each word in the best sequence for each text (Viterbi's algorithm).

    Text ``t`` has the words ``first[t]`` to ``first[t + 1] - 1``. All texts
    advance together, one word at a time, the longest first in order.
    """
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    begin, counts = first[:-1][order], counts[order]
    # How many texts have an n-th word.
    active = np.searchsorted(-counts, -np.arange(1, counts.max(initial=0) + 1), side="right")
    total = np.zeros((len(counts), scores.shape[1]))
    switched = np.zeros(scores.shape, bool)
    came_from = np.zeros(len(scores), np.int64)
    for n, texts in enumerate(active):
        at, sums = begin[:texts] + n, total[:texts]
        if n:
            came_from[at] = best = sums.argmax(axis=1)
            changed = sums[np.arange(texts), best][:, None] - switch
            switched[at] = better = changed > sums
            sums[better] = np.broadcast_to(changed, sums.shape)[better]
        sums += scores[at]
    chosen = np.zeros(len(scores), np.int64)
    now = total.argmax(axis=1)
    for n in range(len(active) - 1, -1, -1):
        texts = active[n]
        at = begin[:texts] + n
        chosen[at] = now[:texts]
        now[:texts] = np.where(switched[at, now[:texts]], came_from[at], now[:texts])
    return chosen


def train(docs: DataFrame, learn: Column) -> Model:
    """A model of all languages in ``docs``, from rows with a language where ``learn`` holds."""

    def count(batches):
        triples, scripts = Counter(), Counter()
        for batch in words.slices(batches):
            names = batch["lang"].dictionary_encode()
            lang_of, names = names.indices.to_numpy(), names.dictionary.to_pylist()
            cut = words.cut(batch["text"], LETTERS)
            word_lang = lang_of[cut.text_of]
            # Bytes of a word, each with the language of its text.
            lengths = cut.ends - cut.starts
            byte = np.repeat(cut.starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
            counts = np.bincount(np.repeat(word_lang, lengths) << BITS | _triples(cut)[byte], minlength=len(names) << BITS)
            script = np.bincount(word_lang * N_SCRIPTS + SCRIPT_OF[cut.data[cut.starts]], minlength=len(names) * N_SCRIPTS)
            for number, name in enumerate(names):
                triples[name] = triples[name] + counts[number << BITS : (number + 1) << BITS]
                scripts[name] = scripts[name] + script[number * N_SCRIPTS : (number + 1) * N_SCRIPTS]
        for name in triples:
            both = np.concatenate([triples[name], scripts[name]])
            seen = np.flatnonzero(both)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(seen)), "bucket": pa.array(seen), "n": pa.array(both[seen])})

    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & learn).select("lang", "text")
    counted = known.mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    # One row for each language and triple at most, whatever the number of texts.
    rows = counted.toPandas()
    languages = sorted(rows["lang"].unique())
    table = np.zeros(((1 << BITS) + N_SCRIPTS, len(languages)))
    table[rows["bucket"], np.searchsorted(np.array(languages, object), rows["lang"])] = rows["n"]
    triples, scripts = table[: 1 << BITS] + 0.5, table[1 << BITS :]
    n_words = np.maximum(1, scripts.sum(axis=0))
    candidates = scripts >= SCRIPT_SHARE * n_words
    written = (scripts >= WRITTEN_SHARE * n_words).any(axis=1) | (not languages)
    # A script that no language is known for leaves all of them.
    candidates[~candidates.any(axis=1)] = True
    return Model(languages, np.log(triples / triples.sum(axis=0)), candidates, written)


def _labelled(texts: pa.Array, model: Model):
    """For each text its language and score, and the words with their languages."""
    cut = words.cut(texts, LETTERS)
    chosen = best_languages(model.word_scores(cut), cut.first) if model.languages else np.zeros(len(cut.starts), np.int64)
    n_languages = max(1, len(model.languages))
    letters = np.bincount(cut.text_of * n_languages + chosen, cut.ends - cut.starts, len(texts) * n_languages).reshape(-1, n_languages)
    share = letters.max(axis=1) / np.maximum(1, letters.sum(axis=1))
    best = np.where(share > 0, letters.argmax(axis=1), -1)
    # Bytes outside ASCII may be signs: where a text has no plain letter, look whether it has any.
    plain = np.add.reduceat(np.append((cut.data >= 0x61) & (cut.data <= 0x7A), 0), np.append(cut.starts, len(cut.data)))[:-1] if len(cut.starts) else np.zeros(0)
    for t in np.flatnonzero((best >= 0) & (np.bincount(cut.text_of, plain, len(texts)) == 0)):
        if not any(map(str.isalpha, texts[t].as_py())):
            best[t], share[t] = -1, 0.0
    names = [*(model.languages or [UNKNOWN]), UNKNOWN]
    return pa.array([names[b] for b in best], pa.string()), share, cut, chosen


def identified_languages(docs: DataFrame, model: Model) -> DataFrame:
    """The languages of each row's text: doc_id, lang_pred, score, spans.

    ``lang_pred`` has most of the letters and ``score`` is its share of them.
    ``spans`` lists the language passages: lang and first and last word, words
    being runs of letters. A text without letters is ``und`` with score 0.
    """

    def label(batches):
        for batch in words.slices(batches):
            best, share, cut, chosen = _labelled(batch["text"], model)
            text = cut.text_of
            begins = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(chosen, prepend=-1) != 0))
            ends = np.append(begins[1:], len(text))[: len(begins)]
            base = cut.first[text[begins]]
            spans = pa.StructArray.from_arrays(
                [pa.array([model.languages[c] if model.languages else UNKNOWN for c in chosen[begins]], pa.string()),
                 pa.array(begins - base, pa.int64()), pa.array(ends - 1 - base, pa.int64())], names=["lang", "first", "last"]
            )
            offsets = np.searchsorted(text[begins], np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], best, pa.array(share), pa.ListArray.from_arrays(pa.array(offsets), spans)],
                names=["doc_id", "lang_pred", "score", "spans"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        label, f"doc_id {id_type}, lang_pred string, score double, spans array<struct<lang:string,first:bigint,last:bigint>>"
    )


def _known_share(cut: words.Words, chosen: np.ndarray, model: Model) -> np.ndarray:
    """For each text the largest share of its letters that one language has.

    Letters of scripts that no language of the model is written in belong to none.
    """
    known = BEGINS & model.written[SCRIPT_OF]
    foreign = (BEGINS & ~known)[cut.data]
    at = np.flatnonzero(foreign)
    width = WIDTH[cut.data[at]]
    byte = np.repeat(at - np.cumsum(width) + width, width) + np.arange(width.sum())
    characters = cut.data[byte].tobytes().decode("utf-8", "surrogatepass")
    foreign[at] = np.fromiter(map(str.isalpha, characters), bool, len(at))

    def in_words(letters):
        sums = np.concatenate([[0], np.cumsum(letters)])
        return sums[cut.ends] - sums[cut.starts]

    n_texts, n_languages = len(cut.counts), max(1, len(model.languages))
    letters = np.bincount(cut.text_of * n_languages + chosen, in_words(known[cut.data]), n_texts * n_languages).reshape(-1, n_languages)
    every = letters.sum(axis=1) + np.bincount(cut.text_of, in_words(foreign), n_texts)
    return letters.max(axis=1) / np.maximum(1, every)


def only_identified(docs: DataFrame, model: Model, score: float = 1 / 3) -> DataFrame:
    """The rows of ``docs`` in which one language has at least ``score`` of the letters, with all their columns.

    Texts with a passage or a notice in another language stay. Texts without letters, jumbles of many languages
    and texts mostly in a script that no language of the model is written in go.
    """

    def choose(batches):
        for batch in words.slices(batches):
            _, share, cut, chosen = _labelled(batch["text"], model)
            yield batch.filter(pa.array((share > 0) & (_known_share(cut, chosen, model) >= score)))

    return docs.mapInArrow(choose, docs.schema)
