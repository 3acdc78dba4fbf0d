import random
import re

from depthfeed.llm import licenses

PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}


def expected(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [
        (i, label)
        for label, phrase in PHRASES.items()
        for i in range(len(tokens))
        if tokens[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in places]
    return (len(tokens), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_phrases_match_a_plain_search(documents):
    rng = random.Random(1)
    vocabulary = "cc by general public license all rights reserved GNU, the".split()
    texts = [None, "", "...", "CC", "cc-by!", "all rights\n\nReserved. " * 50, "cc by cc by cc cc by"]
    texts += [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 60))) for _ in range(60)]
    rows = list(enumerate(texts)) + [(0, "cc by"), (None, "cc by"), (1000, "cc by"), (1000, "cc by")]
    found = licenses.license_labels(documents(rows)).collect()
    columns = ("n_words", "n_base", "first_word", "last_word", "base_labels")
    assert sorted(((r["doc_id"], *(r[c] for c in columns)) for r in found), key=repr) == sorted(
        ((doc_id, *expected(text)) for doc_id, text in rows), key=repr
    )
    assert all(0 <= r["score"] <= 1 for r in found)


def test_notice_with_changed_words_is_found(documents):
    notice = "permission is hereby granted free of charge to any person obtaining a copy of this software"
    gap = notice.replace("free of charge", "entirely free of charge")
    docs = documents([(1, f"made by us. {notice} and so on"), (2, gap), (3, notice[: len(notice) // 2]), (4, "free of charge")])
    labels = {r["doc_id"]: r["labels"] for r in licenses.license_labels(docs).collect()}
    assert labels == {1: "mit", 2: "mit", 3: "", 4: ""}


def test_short_notices_give_their_label(documents):
    notices = {
        "Released under the MIT License.": "mit",
        "Licensed under the MIT license": "mit",
        "You may copy it under the terms of the MIT License.": "mit",
        "Released under the BSD License.": "bsd",
        "Licensed under the BSD 3-Clause License.": "bsd",
        "Distributed under the 2-clause BSD license.": "bsd",
        "Licensed under the Mozilla Public License, Version 2.0.": "mpl-2.0",
        "Subject to the terms of the Mozilla Public License 2.0": "mpl-2.0",
        "Licensed under the Mozilla Public License, Version 1.1.": "",
        "MIT License": "mit",
        "The ISC License": "isc",
        "SPDX-License-Identifier: Apache-2.0": "apache-2.0",
        "// SPDX-License-Identifier: MIT": "mit",
        "SPDX-License-Identifier: BSD-3-Clause": "bsd",
        "Apache License\nVersion 2.0, January 2004": "apache-2.0",
        "A license identifier for MIT students": "",
        "Under the license of the port, the ships of the MIT sail.": "",
    }
    docs = documents([(i, f"Some prose before. {notice} And after.") for i, notice in enumerate(notices)])
    labels = {r["doc_id"]: r["labels"] for r in licenses.license_labels(docs).collect()}
    assert labels == dict(enumerate(notices.values()))


def test_long_templates_are_found(documents):
    """A license text of any length, also where some words differ and where the text breaks off."""
    rng = random.Random(2)
    tokens = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(1000)]
    changed = [t if i % 40 else "changed" for i, t in enumerate(tokens)]
    templates = [licenses.Template("long", " ".join(tokens)), licenses.Template("short", "some words")]
    docs = documents([(1, " ".join(["before", *tokens, "after"])), (2, " ".join(changed)), (3, " ".join(tokens[:300])), (4, " ".join(tokens[::2])), (5, "some words")])
    labels = {r["doc_id"]: r["labels"] for r in licenses.license_labels(docs, templates).collect()}
    assert labels == {1: "long", 2: "long", 3: "long", 4: "", 5: "short"}


def test_labels_match_a_plain_search(documents):
    """Texts that hold a template's words as they are, and texts that lack them."""
    rng = random.Random(3)
    rows, expected = [], {}
    for i in range(150):
        picked = rng.sample(licenses.TEMPLATES, rng.randrange(3))
        words = [f"w{rng.randrange(50)}" for _ in range(20)]
        text = " ".join(words) + " . ".join([" ", *(f"{t.text} {rng.choice(words)}" for t in picked)])
        held = f" {re.sub('[^a-z0-9]+', ' ', text)} "
        rows.append((i, text))
        expected[i] = {t.label for t in licenses.TEMPLATES if f" {t.text} " in held}
    found = {r["doc_id"]: set(filter(None, r["labels"].split(","))) for r in licenses.license_labels(documents(rows)).collect()}
    # A changed word is forgiven in longer templates, so a label more may come, but none is missed.
    assert all(expected[i] <= found[i] for i in expected)
    assert sum(found[i] != expected[i] for i in expected) < 15


def test_no_rows(documents):
    assert licenses.license_labels(documents([])).collect() == []
