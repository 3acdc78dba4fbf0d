import os
import random

import pytest

from depthfeed.llm import tokens

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no folder with the model")
def test_counts_are_the_library_s(documents):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=MODEL)
    rng = random.Random(4)
    parts = ["the", "The", " ", "  ", "   ", "▁", "\n", "\t", "é", "日本", "<s>", "</s>", "<0x41>", "12", ".", "ing", "　", "\x00", "\xa0", "a" * 300]
    texts = [None, "", " ", "▁", "\x00"] + ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(300)]
    texts += ["word " * 5000, "x" * 20000]
    found = {r["doc_id"]: r for r in tokens.token_counts(documents(list(enumerate(texts))), MODEL).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or ""))
        assert (found[i]["n_bytes"], found[i]["n_tokens"], found[i]["over_limit"]) == (len((text or "").encode()), n, n > 4096)
