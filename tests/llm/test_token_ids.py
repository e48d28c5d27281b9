"""Token ids against the tokenizers library itself."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from moodflow.llm.token_ids import TokenIds


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_same_ids_as_the_library(path):
    from tokenizers import Tokenizer

    pick = random.Random(3)
    parts = [" ", "  ", "\n", "\t", " ", "'", "'s", "'re", "'ll", "'S", "a", "the", "Zoë", "9", "10,5", "...", "é",
             "'sabc", " 't", "''d", "日本", "🙂", "́", "²", "_", "-", "\r\n", "'ve ", "x'm9", "\x00"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randint(0, 12))) for _ in range(4000)]
    texts += [None, "", " ", "a" * 5000, "'", "'s", "s'"]
    library, own = Tokenizer.from_file(path), TokenIds(path)
    got = []
    for _, ids, ranges in own.encode(pa.array(texts)):
        got += [ids[a:b].tolist() for a, b in zip(ranges, ranges[1:])]
    want = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [(t, g, w) for t, g, w in zip(texts, got, want) if g != w][:5] == []
    assert np.array_equal(len(got), len(texts))
