import hashlib
import random
import re

import pytest

from depthfeed.llm import phrases


def tokens_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items):
    tokens, hit, found = tokens_of(text), set(), set()
    for item_id, item in items:
        item = tokens_of(item)
        for start in range(max(1, len(item) - 12)):
            window = item[start : start + 13]
            for at in range(len(tokens) - len(window) + 1) if window else ():
                if tokens[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add("null" if item_id is None else str(item_id))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(tokens), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(tokens)


@pytest.mark.parametrize("most_words", [200_000, 30])
def test_overlap_matches_a_plain_search(spark, documents, monkeypatch, most_words):
    monkeypatch.setattr(phrases, "MOST_WORDS", most_words)
    rng = random.Random(9)
    text = lambda n: " ".join(rng.choice(["the", "of", "A", "b2", "é", "word"]) for _ in range(n))
    items = [(1, text(30)), (10, text(13)), (2, text(14)), (3, "the of"), (None, text(20)), (4, None), (5, "..."), (2, text(16)), (7, "rare")]
    texts = [None, "", "rare", "the", "x the. OF y", "word " * 300 + "rare"]
    for _ in range(60):
        _, item = rng.choice(items)
        passage = (item or "").split()
        cut = rng.randrange(0, 4)
        texts.append(" ".join([text(rng.randrange(30)), *passage[cut:], text(rng.randrange(200))]))
    rows = list(enumerate(texts)) + [(1, "rare"), (None, "the of"), (3, "the"), (3, "the")]
    rows += [(2000, "")] * 3 + [(2001, None)] * 3 + [(None, "...")] * 3
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = phrases.contamination(documents(rows), benchmark).collect()
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert sorted((tuple(r[c] for c in columns) for r in found), key=repr) == sorted(
        ((doc_id, *plain(text, items)) for doc_id, text in rows), key=repr
    )
    kept = phrases.without_contaminated(documents(rows), benchmark)
    assert kept.count() == sum(not plain(text, items)[-1] for _, text in rows)


def test_near_matches(spark, documents):
    item = " ".join(f"w{i}" for i in range(13))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    texts = [item, item.replace("w5", "new w5"), item.replace("w5", "a b c d w5"), item.replace("w5", "w6 w5", 1)]
    found = phrases.search(phrases.build_index(documents(list(enumerate(texts)))), benchmark).collect()
    assert {r["doc_id"]: (len(r["items"]), len(r["near_items"])) for r in found} == {0: (1, 1), 1: (0, 1), 2: (0, 0), 3: (0, 1)}


def test_no_rows(spark, documents):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert phrases.contamination(documents([]), benchmark).collect() == []
    assert [r["n_hit"] for r in phrases.contamination(documents([(1, "a b")]), benchmark).collect()] == [0]
