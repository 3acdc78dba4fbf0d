import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from depthfeed.llm import languages

SYLLABLES = {"aa": ["ka", "ko", "ki"], "bb": ["sch", "ung", "ein"], "ru": ["да", "не", "мо"]}


def text(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n))


def test_best_sequence_matches_all_sequences():
    rng = np.random.default_rng(3)
    first = np.array([0, 4, 4, 5, 11])
    scores = rng.normal(size=(11, 3)) * 3
    found = languages.best_languages(scores, first, switch=2.0)
    for a, b in itertools.pairwise(first):
        value = lambda path: sum(scores[a + i, l] for i, l in enumerate(path)) - 2.0 * sum(x != y for x, y in itertools.pairwise(path))
        best = max(itertools.product(range(3), repeat=b - a), key=value)
        assert np.isclose(value(found[a:b]), value(best))


def test_mixed_texts_have_spans(spark, documents):
    rng = random.Random(2)
    rows = [(i, text(rng, lang, rng.randrange(3, 80)), lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), k=300))]
    rows += [(900, None, "aa"), (901, "", "aa"), (902, "12 !? —", None), (903, "— …", "bb"), (904, "νη", None), (None, "kaka", None)]
    rows += [(905, f"{text(rng, 'aa', 30)} {text(rng, 'bb', 60)} ein {text(rng, 'ru', 20)}", None)]
    docs = documents(rows)
    model = languages.train(docs, learn=F.coalesce(F.col("doc_id") % 3 != 1, F.lit(False)))
    found = {r["doc_id"]: r for r in languages.identified_languages(docs, model).collect()}
    assert len(found) == len(rows)
    assert np.mean([found[i]["lang_pred"] == lang for i, _, lang in rows[:300] if i % 3 == 1]) > 0.98
    assert [found[i]["lang_pred"] for i in (900, 901, 902, 903)] == ["und"] * 4
    assert found[904]["lang_pred"] in SYLLABLES
    assert [tuple(s) for s in found[905]["spans"]] == [("aa", 0, 29), ("bb", 30, 90), ("ru", 91, 110)]
    kept = languages.only_identified(docs, model)
    # Greek is no language of these texts.
    assert kept.schema == docs.schema and kept.count() == len(rows) - 5


def test_texts_in_unknown_scripts_are_not_kept(documents):
    rng = random.Random(4)
    known = [(i, text(rng, lang, 40), lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    latin, russian = text(rng, "aa", 30), text(rng, "ru", 30)
    kept = [(100, f"{latin} {russian[:40]}"), (101, "“kaka” — “koki” … " * 9), (102, "kaka 🙂🙂🙂🙂🙂🙂🙂🙂🙂🙂🙂🙂")]
    gone = [(200, russian), (201, f"kaka {russian}"), (202, "— “да” — " * 9), (203, "ქართული ენა"), (204, "中文没有空格"), (205, "🙂")]
    docs = documents(known + kept + gone)
    model = languages.train(docs, learn=F.lit(True))
    assert {r["doc_id"] for r in languages.only_identified(docs, model).collect()} == {row[0] for row in known + kept}


def test_nothing_to_learn_from(documents):
    docs = documents([(1, "a b"), (2, None)])
    model = languages.train(docs, learn=F.lit(True))
    assert [r["lang_pred"] for r in languages.identified_languages(docs, model).collect()] == ["und", "und"]
    assert [r["doc_id"] for r in languages.only_identified(docs, model).collect()] == [1]
    assert languages.identified_languages(docs.limit(0), model).collect() == []
