import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from depthfeed.llm import simhash


def plain_fingerprint(text):
    tokens = "".join(c.lower() if c.isascii() else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        tokens = tokens.replace(space, " ")
    tokens = [t for t in tokens.split(" ") if t]
    grams = [" ".join(tokens[i : i + 3]) for i in range(max(1, len(tokens) - 2))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits=2):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= max_bits and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("subtree", [1 << 14, 8])
def test_groups_match_all_pairs(spark, documents, monkeypatch, subtree):
    monkeypatch.setattr(simhash, "SUBTREE", subtree)
    rng = random.Random(3)
    texts = [None, "", " \n", "One", "one two", "one\x0btwo", "É é a b", "É É a b"]
    for _ in range(25):
        tokens = [rng.choice("abcdefgh") * rng.randrange(1, 5) for _ in range(80)]
        for _ in range(5):
            texts.append(" ".join(tokens))
            tokens[rng.randrange(80)] = "changed"
    rows = [(100 + i, text) for i, text in enumerate(texts)]
    rng.shuffle(rows)
    prints = [plain_fingerprint(text) for _, text in rows]
    groups = plain_components(prints)
    smallest = {g: min(rows[i][0] for i in range(len(rows)) if groups[i] == g) for g in groups}
    expected = {doc_id: (f"{p:016x}", smallest[g]) for (doc_id, _), p, g in zip(rows, prints, groups)}
    found = simhash.near_duplicates(documents(rows)).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in found} == expected
    assert 25 <= len(set(smallest.values())) < len(rows)


def test_walk_finds_every_close_pair():
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 30), dtype=np.uint64)
    leaves = np.unique(np.concatenate([centres, (centres[:, None] ^ flips).ravel()]))
    home, guests = leaves[::2], leaves[1::2]
    for a, b in ((home, guests), (leaves, leaves)):
        near = np.argwhere(np.bitwise_count(a[:, None] ^ b[None, :]) <= 2)
        expected = {tuple(sorted(p)) if a is b else tuple(p) for p in near.tolist() if not (a is b and p[0] == p[1])}
        found = [p for i, j in simhash.close_pairs(a, b, 2) for p in zip(i.tolist(), j.tolist())]
        assert Counter(tuple(sorted(p)) if a is b else p for p in found) == Counter(expected)


def test_one_of_each_group_stays(documents):
    rows = [(5, "a b c d"), (3, "a b c d"), (3, "a b c d"), (7, "other words here"), (None, "nameless text"), (None, None), (9, "")]
    kept = simhash.without_near_duplicates(documents(rows))
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=repr) == sorted(
        [(3, "a b c d"), (7, "other words here"), (None, "nameless text"), (9, "")], key=repr
    )
    assert simhash.without_near_duplicates(documents([])).collect() == []
