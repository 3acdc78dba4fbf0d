import random
import re
from collections import Counter

import pytest

from depthfeed.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts):
    lower = lambda word: "".join(c.lower() if c.isascii() else c for c in word)
    counts = Counter(lower(w) for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * n else None
    rows = []
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return sorted(rows)


@pytest.mark.parametrize("batch", [10_000, 3])
def test_variants_match_all_pairs(spark, documents, batch):
    rng = random.Random(6)
    words = ["aaaaa", "aaaaaa", "aaaaaaa", "baaaaa", "aaaaab", "Großen", "großen", "GROßEN", "grosen", "große", "ÿÀ×÷ab", "ÿÀ×÷abc", "shorter", "short", "shor"]
    words += ["l" + "o" * 3000 + "ng", "l" + "o" * 3001 + "ng", "l" + "o" * 1500 + "0" + "ng", "l" + "o" * 1500 + "a" + "o" * 1499 + "ng"]
    while len(words) < 250:
        word = rng.choice(words[:9] + words[-100:])
        i = rng.randrange(len(word))
        if len(word) < 100:
            words.append(rng.choice([word[:i] + word[i + 1 :], word[:i] + rng.choice("abé") + word[i:], word[:i] + rng.choice("abé") + word[i + 1 :]]))
    texts = [None, "", "1 2", "ĀāĂ ābcdefg", "x😀x"]
    for _ in range(60):
        texts.append(rng.choice([" ", ", ", "\n", "1"]).join(rng.choice(words[: rng.randrange(5, 250)]) for _ in range(60)))
    rows = [(i, text) for i, text in enumerate(texts)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = sorted(tuple(r) for r in spelling.spelling_variants(documents(rows)).collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == plain_variants(texts)
    assert sum(r[1] is not None for r in found) > 20 and any(r[1] != r[2] for r in found if r[1])


def test_no_words(documents):
    assert spelling.spelling_variants(documents([(1, None), (2, "a b")])).collect() == []
    assert spelling.spelling_variants(documents([])).collect() == []
