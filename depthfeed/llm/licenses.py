"""License scans: find license phrases and notices in texts by diagonal voting.

Every pair of neighbouring words of every text is joined to the places where
the same pair stands in a template. A match at word ``p`` of the text and word
``t`` of the template votes for the diagonal ``p - t``, the place where the
template would begin. A phrase that stands in the text word for word collects
all its votes on one diagonal; one with words added or left out spreads them
over neighbouring diagonals, which are merged before the span is verified.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depthfeed.llm import words
from depthfeed.llm.rows import identified

GRAM = 2
#: A template's word pairs are numbered in the bits of a long. A longer one is looked for in sections.
MAX_WORDS = 64
#: Share of a template's word pairs that a span must hold, and the span's most words for each of the template.
COVERAGE, STRETCH = 0.8, 1.25
#: More template pairs than this are joined by a shuffle instead of being sent to all tasks.
MAX_SENT = 100_000


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    #: A base template counts only where its words stand consecutively.
    base: bool = False


#: Licenses by the names that short notices give them.
NAMES = [
    ("mit", "mit license"),
    ("isc", "isc license"),
    ("bsd", "bsd license"),
    ("bsd", "bsd 2 clause license"),
    ("bsd", "bsd 3 clause license"),
    ("bsd", "2 clause bsd license"),
    ("bsd", "3 clause bsd license"),
    ("mpl-2.0", "mozilla public license 2 0"),
]

#: How file headers name a license: "SPDX-License-Identifier: ...".
IDENTIFIERS = [
    ("mit", "mit"), ("isc", "isc"), ("apache-2.0", "apache 2 0"), ("bsd", "bsd 2 clause"), ("bsd", "bsd 3 clause"), ("mpl-2.0", "mpl 2 0"),
    ("gpl-notice", "gpl 2 0"), ("gpl-notice", "gpl 3 0"), ("cc-by-sa", "cc by sa 4 0"), ("cc-by-nc", "cc by nc 4 0"),
]

TEMPLATES = [
    Template("cc-by", "cc by", base=True),
    Template("gpl", "general public license", base=True),
    Template("reserved", "all rights reserved", base=True),
    Template("apache-2.0", "licensed under the apache license version 2 0"),
    Template("gpl-notice", "licensed under the gnu general public license version 3"),
    Template("cc-by-nc", "licensed under cc by nc 4 0"),
    Template("cc-by-sa", "licensed under cc by sa 4 0"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    # "Released under the ...", "subject to the terms of the ...", whatever the verb.
    *[Template(label, f"{lead} the {name}") for lead in ("under", "terms of") for label, name in NAMES],
    # The name alone, as a heading has it.
    *[Template(label, name) for label, name in NAMES],
    *[Template(label, f"spdx license identifier {name}") for label, name in IDENTIFIERS],
    # How the full texts begin.
    Template("apache-2.0", "apache license version 2 0 january 2004"),
    Template("gpl-notice", "gnu general public license version 2 june 1991"),
    Template("gpl-notice", "gnu general public license version 3 29 june 2007"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
]


def sections(template: Template) -> list[list[str]]:
    """The template's words, in parts of similar length where they are too many. A part that is found counts for all."""
    tokens = template.text.split()
    n = -(-len(tokens) // MAX_WORDS)
    return [tokens[len(tokens) * i // n : len(tokens) * (i + 1) // n] for i in range(n)]


def _word_pairs(batches):
    """For each text a row with its number of words, and a row for each of its word pairs."""
    for batch in words.slices(batches):
        cut = words.cut(batch["text"])
        none = pa.nulls(len(batch), pa.int32())
        yield _rows(batch, np.arange(len(batch)), pa.array(cut.counts), none, pa.nulls(len(batch), pa.string()))
        # All words with one space after each: every GRAM-th word boundary then cuts the bytes into word pairs.
        in_word = np.zeros(len(cut.data) + 1, np.int8)
        in_word[cut.starts] += 1
        in_word[cut.ends + 1] -= 1
        packed = cut.data.copy()
        packed[cut.ends] = 0x20
        packed = packed[np.cumsum(in_word[:-1], dtype=np.int8) > 0]
        bounds = np.concatenate([[0], np.cumsum(cut.ends - cut.starts + 1)]).astype(np.int32)
        text_of = cut.text_of
        for phase in range(GRAM):
            offsets = bounds[phase::GRAM]
            at = np.arange(phase, len(text_of), GRAM)[: max(0, len(offsets) - 1)]
            if not len(at):
                continue
            grams = pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets.copy()), pa.py_buffer(packed))
            inside = text_of[at] == text_of[at + GRAM - 1]
            at = at[inside]
            position = (at - cut.first[text_of[at]]).astype(np.int32)
            yield _rows(batch, text_of[at], pa.nulls(len(at), pa.int64()), pa.array(position), grams.filter(pa.array(inside)))


def _rows(batch, row, n_words, position, gram):
    row = pa.array(row)
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"].take(row), batch["text_hash"].take(row), n_words, position, gram],
        names=["doc_id", "text_hash", "n_words", "position", "gram"],
    )


def _template_pairs(spark, templates) -> DataFrame:
    rows = []
    parts = [(template, tokens) for template in templates for tokens in sections(template) or [[]]]
    for number, (template, tokens) in enumerate(parts):
        if len(tokens) < GRAM or template.base and len(template.text.split()) > MAX_WORDS:
            raise ValueError(f"a template has {GRAM} words or more, a base one up to {MAX_WORDS}: {template.text!r}")
        # A phrase may lose or gain a word in a notice of four; base and shorter phrases may not.
        slack = 0 if template.base else len(tokens) // 4
        rows += [
            (number, template.label, template.base, len(tokens), slack, at, "".join(f"{w} " for w in tokens[at : at + GRAM]))
            for at in range(len(tokens) - GRAM + 1)
        ]
    pairs = spark.createDataFrame(
        rows, "template int, label string, base boolean, n_template int, slack int, template_position int, template_gram string"
    ).withColumn("template_hash", F.xxhash64("template_gram"))
    return F.broadcast(pairs) if len(rows) <= MAX_SENT else pairs


def license_spans(docs: DataFrame, templates: list[Template] = TEMPLATES) -> DataFrame:
    """Each text's number of words and the spans where a template may stand.

    Result: doc_id, text_hash, copies, n_words, spans: array of (label, base,
    first, last, coverage, verified). ``first`` and ``last`` are word positions
    from 0, ``coverage`` is the share of the template's word pairs found there.
    One row for each different (doc_id, text); ``copies`` counts its rows.
    Null and empty texts have no words and no spans.
    """
    schema = docs.schema["doc_id"].dataType.simpleString()
    grams = identified(docs).mapInArrow(
        _word_pairs, f"doc_id {schema}, text_hash bigint, n_words bigint, position int, gram string"
    )
    pairs = _template_pairs(docs.sparkSession, templates)
    same = (F.xxhash64(grams["gram"]) == pairs["template_hash"]) & (grams["gram"] == pairs["template_gram"])
    text = ["doc_id", "text_hash"]
    # All that follows groups by the text, so this is the only shuffle. Pairs that matched nothing stay behind.
    found = (
        grams.join(pairs, same, "left")
        .where("template is not null or n_words is not null")
        .select(*text, "n_words", "template", "label", "base", "n_template", "slack", "template_position",
                (F.col("position") - F.col("template_position")).alias("diagonal"))
        .repartition(*text)
    )
    bit = F.expr("shiftleft(1L, template_position)")
    diagonals = found.groupBy(*text, "template", "label", "base", "n_template", "slack", "diagonal").agg(
        F.count("*").alias("rows"), F.max("n_words").alias("n_words"), F.bit_or(bit).alias("seen"),
        F.min("template_position").alias("low"), F.max("template_position").alias("high"),
    )
    along = Window.partitionBy(*text, "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > F.col("slack"), F.lit(True))
    merged = (
        diagonals.withColumn("apart", apart.cast("int"))
        .withColumn("place", F.sum("apart").over(along))
        .groupBy(*text, "template", "label", "base", "n_template", "place")
        .agg(
            F.max("rows").alias("rows"), F.max("n_words").alias("n_words"),
            F.min(F.col("diagonal") + F.col("low")).alias("first"),
            F.max(F.col("diagonal") + F.col("high") + GRAM - 1).alias("last"),
            (F.bit_count(F.bit_or("seen")) / (F.col("n_template") - GRAM + 1)).alias("coverage"),
        )
    )
    needed = F.when(F.col("base"), 1.0).otherwise(COVERAGE)
    verified = (F.col("coverage") >= needed) & (F.col("last") - F.col("first") + 1 <= F.col("n_template") * STRETCH)
    span = F.struct("label", "base", "first", "last", "coverage", verified.alias("verified"))
    return merged.groupBy(*text).agg(
        F.max(F.when(F.col("template").isNull(), F.col("rows"))).alias("copies"),
        F.max("n_words").alias("n_words"),
        F.collect_list(F.when(F.col("template").isNotNull(), span)).alias("spans"),
    )


def license_labels(docs: DataFrame, templates: list[Template] = TEMPLATES) -> DataFrame:
    """The licenses that each text names, one row for each row of ``docs``.

    Result: doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score. Base columns count the places of base templates; labels are
    distinct, sorted and joined by commas. The score is the largest share of a
    template found in one place, 0 for a text that shares no word pair.
    """
    base = F.filter("spans", lambda s: s["verified"] & s["base"])
    verified = F.filter("spans", lambda s: s["verified"])
    names = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    firsts = F.transform(base, lambda s: s["first"].cast("long"))
    return license_spans(docs, templates).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(firsts).alias("first_word"), F.array_max(firsts).alias("last_word"),
        names(base).alias("base_labels"), names(verified).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0)).alias("score"),
        F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"),
    ).drop("copy")
