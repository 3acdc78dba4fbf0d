"""The stages from raw documents to a training mix, on tables that the test builds."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

ENGLISH = "the house of this tree with that water and which other people from there would their about".split()
GERMAN = "das haus und der baum mit wasser nicht eine auch werden andere menschen durch über schon".split()
JUNK = "$$$ CLICK!! win >>> FREE!!".split()


def prose(rng, vocabulary, n):
    return " ".join(f"{rng.choice(vocabulary)}{rng.choice(['', '', 'n', 's', 'er'])}" for _ in range(n))


@pytest.fixture()
def folder(spark, documents, tmp_path):
    """Writes the tables of a corpus and names their folder."""

    def write(rows, items, labels, **more):
        docs = documents(rows).select("*", *[F.lit(value).alias(name) for name, value in more.items()])
        benchmark = spark.createDataFrame(items, "item_id string, text string")
        known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
        for name, table in (("documents", docs), ("benchmark", benchmark), ("labels", known)):
            table.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def corpus():
    """Clean documents in two languages and sources, with junk, copies and a benchmark passage among them."""
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(300):
        lang, vocabulary = ("en", ENGLISH) if i % 3 else ("de", GERMAN)
        junk = i % 5 == 0
        text = prose(rng, vocabulary, 60) + (" " + " ".join(rng.choices(JUNK, k=30)) if junk else "")
        rows.append((i, text, lang, "web" if i % 4 else "books"))
        labels.append((i, int(not junk), 0))
    item = prose(rng, ENGLISH, 40)
    copied = rows[1][1]
    rows += [(1000, f"{prose(rng, ENGLISH, 30)} {item}", "en", "web"), (1001, copied, "en", "web"), (1002, copied, None, None)]
    return rows, [("q1", item), (None, None)], labels


@pytest.mark.parametrize("more", [{}, {"size": 1, "doc": "x", "row": None, "text_hash": 2, "score": 0.5, "component": "y"}])
def test_each_stage_takes_effect(spark, folder, more):
    rows, items, labels = corpus()
    path = folder(rows, items, labels, **more)
    docs = spark.read.parquet(f"{path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, path).checkpoint()
        assert docs.columns == spark.read.parquet(f"{path}/documents.parquet").columns
        kept[name] = [r["doc_id"] for r in docs.collect()]
    clean = {i for i in range(300) if i % 5}
    assert set(kept["quality"]) == clean | {1000, 1001, 1002}
    assert set(kept["language"]) == set(kept["quality"])
    assert sorted(kept["near duplicates"]) == sorted(clean | {1000})
    assert sorted(kept["benchmark"]) == sorted(clean)
    assert set(kept["mix"]) <= clean and max(map(kept["mix"].count, clean)) == 2
    result = corpus_pipeline.run(spark, path)
    assert sorted(r["doc_id"] for r in result.collect()) == sorted(kept["mix"])


def test_odd_and_missing_rows(spark, folder):
    odd = [(None, None, None, None), (1, None, "en", "a"), (1, "", "en", "a"), (2, "the house", "en", None), (2, "the house", "en", None)]
    found = corpus_pipeline.run(spark, folder(odd, [], []))
    assert {r["text"] for r in found.collect()} <= {"the house"}


def test_no_rows(spark, folder):
    assert corpus_pipeline.run(spark, folder([], [], [])).collect() == []
