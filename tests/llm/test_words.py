import re

import numpy as np
import pyarrow as pa

from depthfeed.llm import words

TEXTS = ["Hello, World 42!", None, "", "  ", "é-ß ÀB c", "x" * 3000 + " y", "a\x00b\tc", "one", "one"]


def test_words_match_the_pattern():
    cut = words.cut(pa.array(TEXTS))
    for t, text in enumerate(TEXTS):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        expected = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        found = [bytes(cut.data[cut.starts[i] : cut.ends[i]]).decode() for i in range(cut.first[t], cut.first[t + 1])]
        assert found == expected


def test_equal_words_have_equal_hashes():
    cut = words.cut(pa.array(TEXTS))
    by_word = {}
    for start, end, h in zip(cut.starts, cut.ends, cut.hashes()):
        by_word.setdefault(bytes(cut.data[start:end]), set()).add(int(h))
    assert all(len(hashes) == 1 for hashes in by_word.values())
    assert len(set.union(*by_word.values())) == len(by_word)


def test_slices_hold_every_row_once():
    batch = pa.RecordBatch.from_pydict({"text": pa.array(TEXTS)})
    parts = list(words.slices([batch, batch.slice(0, 0)], size=20))
    assert len(parts) > 2
    assert [t for part in parts for t in part["text"].to_pylist()] == TEXTS
    assert np.sum([len(part) for part in parts]) == len(TEXTS)
