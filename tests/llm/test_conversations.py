import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from depthfeed.llm import conversations


def plain_tree(talks):
    """All figures of each beginning, by looking at every conversation for every one."""
    members = defaultdict(list)
    for conv_id, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    found = {}
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        ends = sorted(c for c in convs if len(talks[c]) == len(path))
        found[path] = (
            min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
            sum(len(p) == len(path) + 1 for p in below),
            sum(not any(q[:-1] == p for q in members if q) for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        )
    return sorted(found.values(), key=repr)


def made_talks(seed):
    # Made-up chat turns.
    rng = random.Random(seed)
    talks = {0: [], 900: []}
    for conv_id in range(1, 70):
        start = talks[rng.choice(list(talks))]
        talks[conv_id] = start[: rng.randrange(len(start) + 1)] + [
            (rng.choice(["user", "assistant"]), rng.choice(["", "yes", "no", "größer", "x" * 40])) for _ in range(rng.randrange(4))
        ]
    return talks


@pytest.mark.parametrize("run", [1 << 20, 7])
def test_figures_match_a_plain_tree(spark, monkeypatch, run):
    monkeypatch.setattr(conversations, "RUN_TURNS", run)
    talks = made_talks(run)
    rows = [(c, None if i == 0 else 3 * i, role or None, text or None, "extra") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "")], "conv_id long, turn long, role string, text string, node string")
    known = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    tree, members = conversations.prefix_tree(turns, known)
    digests = {r["ending"]: r["ends_sha256"] for r in conversations.ending_digests(members).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    found = [(*r[:7], digests.get(r["ending"], nothing)) for r in tree.collect()]
    assert sorted(found, key=repr) == plain_tree(talks)


def test_runs_inside_one_part(spark, monkeypatch):
    """Runs that follow each other in a task join up like those of different tasks."""
    figures = lambda turns: sorted(map(repr, (r[:7] for r in conversations.prefix_tree(turns)[0].collect())))
    talks = made_talks(5)
    rows = [(c, i, *turn) for c, turns in talks.items() for i, turn in enumerate(turns)] * 1
    rows += [(1000 + c, i, "user", f"{c % 1500 >> i}") for c in range(3000) for i in range(12)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole = figures(turns)
    monkeypatch.setattr(conversations, "RUN_TURNS", 100)
    assert figures(turns) == whole


def test_double_array_finds_children_only():
    rng = np.random.default_rng(2)
    talks = sorted({tuple(rng.integers(0, 50, rng.integers(1, 6)).tolist()) for _ in range(400)})
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in talks])])
    parent, code, _ = conversations.nodes_of(np.concatenate([np.array(t) for t in talks]), bounds)
    trie = conversations.DoubleArray(parent, code)
    assert len(set(trie.slot.tolist())) == len(parent)
    children = {(p, c): i for i, (p, c) in enumerate(zip(parent.tolist(), code.tolist())) if i}
    for node in range(len(parent)):
        to = trie.step(np.full(50, trie.slot[node]), np.arange(50))
        assert to.tolist() == [trie.slot[children[node, c]] if (node, c) in children else -1 for c in range(50)]


def test_no_conversations(spark):
    tree, members = conversations.prefix_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert tree.collect() == members.collect() == []
