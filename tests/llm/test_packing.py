"""Token pieces, packing and training order. All texts are made up."""

import os
import random
import zlib

import numpy as np
import pytest

from moodflow.llm.packing import best_two_fit, packed_documents, token_pieces
from moodflow.llm.training_order import read_slots, slots, write_training_order


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(1)
    rows = [(i, " ".join(pick.choice(["cat", "Dog", "Zürich", "42"]) for _ in range(pick.choice([0, 1, 40, 300, 900]))))
            for i in range(150)]
    return rows + [(900, None), (901, ""), (902, "same"), (903, "same")]


def test_two_pieces_replace_the_smallest():
    # 6+3 leaves a gap of 1; 2+2 fill the place of the 3.
    sequence, offset = best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert sequence.tolist() == [0, 1, 0, 0] and sorted(offset[[0, 2, 3]].tolist()) == [0, 6, 8]


def test_every_sequence_is_gapless():
    pick = np.random.default_rng(2)
    lengths = np.concatenate([pick.integers(1, 2049, 3000), pick.integers(1, 60, 2000)])
    sequence, offset = best_two_fit(lengths, 2048)
    for s in np.unique(sequence):
        at = np.flatnonzero(sequence == s)
        at = at[np.argsort(offset[at])]
        assert offset[at].tolist() == [0, *np.cumsum(lengths[at])[:-1]] and lengths[at].sum() <= 2048
    assert len(np.unique(sequence)) <= 1.01 * lengths.sum() / 2048 + 1


def test_packed_documents(spark, path, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id long, text string, length int")
    rows = packed_documents(docs.repartition(3), path, 256).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r["id"], r["piece"])):
        found.setdefault(r["id"], []).append(r)
    assert len(found) == len(texts)
    for i, text in texts:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for k, r in enumerate(found[i]):
            assert (r["piece"], r["start"]) == (k, at) and (k == 0 or r["length"] == 256)
            assert r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids) and len(found[i]) == -(-len(ids) // 256)
    assert token_pieces(docs.limit(0), path).count() == 0 and packed_documents(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("count", [1, 2, 3, 5, 64, 65, 1000])
def test_slots_are_a_permutation(count):
    assert sorted(slots(np.arange(count), count, 9).tolist()) == list(range(count))


def test_training_order_round_trip(spark, path, texts, tmp_path):
    from tokenizers import Tokenizer

    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    rows = write_training_order(docs, path, f"file:{tmp_path}/a", key=5, length=64, per_shard=50).collect()
    assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
    read = list(read_slots(f"file:{tmp_path}/a", 0, len(rows), 64, 50))
    assert all(zlib.crc32(read[r["slot"]].tobytes()) == r["ids_crc32"] for r in rows)
    again = list(read_slots(f"file:{tmp_path}/a", 47, 60, 64, 50))
    assert np.array_equal(again, read[47:60])
    library = Tokenizer.from_file(path)
    want = sorted(x for _, t in texts for x in [*library.encode(t or "").ids, 50256])
    got = sorted(x for s in read for x in s.tolist())
    assert got[:got.index(50256)] == want[:want.index(50256)]
    assert write_training_order(docs.limit(0), path, f"file:{tmp_path}/b", key=5).count() == 0
