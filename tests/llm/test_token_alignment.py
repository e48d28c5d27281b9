"""Tokens of two tokenizers side by side, against a plain count over whole texts. All texts are made up."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from moodflow.llm.token_alignment import align_tokenizers


@pytest.fixture(scope="module")
def files():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def decoders():
    """Bytes of a token of each side, written apart from the library."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    table = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}

    def piece(token):
        if len(token) == 6 and token.startswith("<0x"):
            return bytes.fromhex(token[3:5])
        return token.replace("▁", " ").encode()

    return lambda token: bytes(table[c] for c in token), piece


def plain(texts, files):
    """The whole texts encoded by the libraries, all pairs of overlapping tokens counted one by one."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_side, b_side = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a_side.encode_special_tokens = True
    a_raw, b_raw = decoders()
    rows, held = {}, defaultdict(set)
    for i, text in texts:
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        spans = []
        for ids, raw in ((a, lambda x: a_raw(a_side.id_to_token(x))), (b, lambda x: b_raw(b_side.id_to_piece(x)))):
            at, side = 0, []
            for x in ids:
                side.append((at, at + len(raw(x)), x))
                at += len(raw(x))
            spans.append((side, b"".join(map(raw, ids))))
        (sa, joined_a), (sb, joined_b) = spans
        if not text or {joined_a, joined_b} != {(" " + text).encode()}:
            rows[i] = (0, 0, 0, [], "")
            continue
        links = [(x, y) for s, e, x in sa for t, f, y in sb if s < f and t < e]
        cuts = sorted({e for _, e, _ in sa} & {e for _, e, _ in sb})
        names = [",".join(str(x) for s, e, x in side if low <= s and e <= high)
                 for low, high in zip([0, *cuts], cuts) for side in (sa, sb)]
        rows[i] = (len(a), len(b), len(cuts), links, ";".join(f"{x}|{y}" for x, y in zip(names[::2], names[1::2])))
        for pair in set(links):
            held[pair].add(i)
    counts = {pair: len(ids) for pair, ids in held.items()}
    most = Counter()
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    return {i: (na, nb, ng, len(links), sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links),
                hashlib.sha256(g.encode()).hexdigest() if g else "") for i, (na, nb, ng, links, g) in rows.items()}, counts


def test_equal_to_a_plain_count(spark, files):
    pick = random.Random(8)
    words = ["the", "running", "Überraschung", "aaa", "aaaa", "aaaaaaa", "l'été", "日本語", "🙂", "x=1;", "...", "\n", "\t", "",
             " ", "don't", "<|endoftext|>", "<s>", " ", "\x1c", "1234567", "niño", "<0x41>", "é"]
    texts = [(i, " ".join(pick.choices(words, k=pick.randint(1, 25)))) for i in range(120)]
    texts += [(200, None), (201, ""), (202, " "), (203, "   "), (204, "same text"), (205, "same text"), (206, "a▁b"),
              (207, " leading"), (208, "trailing "), (209, "word " * 3000), (210, "z" * 4000)]
    want, counts = plain(texts, files)
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in texts], "doc_id long, text string, block int, a int")
    for block_parts in (10, 2_000_000):
        found = align_tokenizers(docs.repartition(3), *files, block_parts=block_parts)
        got = {r["id"]: tuple(r)[1:] for r in found.documents.collect()}
        assert {i: (got[i], want[i]) for i in want if got[i] != want[i]} == {} and len(got) == len(texts)
        assert {(r["a"], r["b"]): r["docs"] for r in found.pairs.collect()} == counts
    assert want[206][0] == 0 and want[202][0] > 0


def test_no_rows_and_only_empty_texts(spark, files):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    rows = align_tokenizers(docs, *files, with_groups=True).documents.collect()
    assert sorted(tuple(r) for r in rows) == [(i, *[0] * 6, "", "") for i in (1, 2)]
    assert align_tokenizers(docs.limit(0), *files).documents.count() == 0
