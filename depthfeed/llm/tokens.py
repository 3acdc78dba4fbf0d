"""Token counts: what each text costs a language model that reads word pieces.

A byte-pair tokenizer spends its time merging, yet most words of a text are
single entries of its vocabulary. Before the job starts, every vocabulary
entry is encoded by itself, and those that come out as one token are known to
count 1. Tasks cut texts into pre-tokens (a run of spaces with the word behind
it), look them up, and hand the library only the rest.

The cut is safe where no entry of the vocabulary has a space behind another
character, so that no merge can cross it; this is checked for the model.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthfeed.llm import words

#: How the model writes a space.
MARK = "▁"
PRE_TOKEN = re.compile(" +[^ ]*")
#: Counts of pre-tokens outside the vocabulary that a task remembers before it starts anew.
REMEMBERED = 200_000


class Counts(dict):
    """The number of tokens of each pre-token; those not known yet are encoded."""

    def __init__(self, model: bytes, whole: list[str]):
        from sentencepiece import SentencePieceProcessor

        self.whole = whole
        self.encode = SentencePieceProcessor(model_proto=model).encode
        super().__init__(dict.fromkeys(whole, 1))

    def __missing__(self, pre_token: str) -> int:
        # The library itself puts one space before what it is given.
        n = len(self.encode(pre_token[1:])) if len(pre_token) > 1 else 1
        if len(self) > len(self.whole) + REMEMBERED:
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))
        if len(pre_token) < 100:
            self[pre_token] = n
        return n


def whole_tokens(model: bytes) -> list[str]:
    """The pre-tokens that the model encodes as one token."""
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_proto=model)
    pieces = [library.id_to_piece(i) for i in range(library.vocab_size())]
    if any(MARK in piece.lstrip(MARK) for piece in pieces) or library.encode(" a  b ", out_type=str) != [MARK, f"{MARK}a", MARK, f"{MARK}b", MARK]:
        raise ValueError("this model merges or drops spaces between words, so its texts can't be cut there")
    alone = [piece.replace(MARK, " ") for piece in pieces if len(piece) > 1 and piece[0] == MARK]
    return [text for text, ids in zip(alone, library.encode([text[1:] for text in alone])) if len(ids) == 1]


def token_counts(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """The length of each text in bytes and tokens, one row for each row of ``docs``.

    Result: doc_id, n_bytes, n_tokens, over_limit (more tokens than ``limit``).
    Counts are those of the sentencepiece library for ``model_file``, without
    begin or end tokens. Null and empty texts have none.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    whole = whole_tokens(model)

    def count(batches):
        known = Counts(model, whole)
        for batch in words.slices(batches):
            totals = []
            for text in batch["text"].to_pylist():
                spaced = " " + text.replace(MARK, " ") if text else ""
                totals.append(sum(map(known.__getitem__, PRE_TOKEN.findall(spaced))))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array(totals, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"]
            )

    schema = docs.schema["doc_id"].dataType.simpleString()
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counted = docs.select("doc_id", "text", n_bytes).mapInArrow(count, f"doc_id {schema}, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
