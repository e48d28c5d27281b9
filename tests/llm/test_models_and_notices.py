"""The recurrent network and the licence scan. All texts are made up for the tests."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa

from moodflow.llm import toxicity
from moodflow.llm.gated_network import SIZE, Network
from moodflow.llm.licences import PHRASES, licence_notices
from moodflow.llm.toxicity import fit, toxicity_scores


def test_gradients():
    pick = np.random.default_rng(0)
    net = Network(np.zeros(0, np.uint64), np.zeros(0), seed=3)
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    x, mask = pick.normal(size=(6, 4, SIZE)), np.ones((6, 4), bool)
    mask[4:, 1] = False
    aim = pick.normal(size=4)
    logits, kept = net.forward(x, mask, keep=True)
    slopes, d_x = net.backward(aim, kept)
    for name, slope in slopes.items():
        for at in [np.unravel_index(i, slope.shape) for i in pick.integers(0, slope.size, 5)]:
            old, values = net.weights[name][at], []
            for step in (1e-2, -1e-2):
                net.weights[name][at] = old + step
                values.append(net.forward(x, mask)[0] @ aim)
            net.weights[name][at] = old
            assert abs((values[0] - values[1]) / 2e-2 - slope[at]) < 2e-3 * max(1, abs(slope[at])), name


def test_held_out_accuracy(spark):
    pick = random.Random(2)
    plain = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in ("n", "r", "st", "l")]
    bad = ["grobian", "flegel", "tölpel"]

    def text(toxic):
        words = [pick.choice(plain) for _ in range(pick.choice([12, 80, 400]))]
        for _ in range(toxic * pick.randint(1, 4)):
            words[pick.randrange(len(words))] = pick.choice(bad)
        return " ".join(words)

    labels = np.array([i % 4 == 0 for i in range(600)], np.int64)
    network = fit([text(k) for k in labels], labels)
    rows = [(i, text(i % 3 == 0), i) for i in range(300)] + [(900, None, 1), (901, "", 1), (902, "!?", 1)]
    got = {r["id"]: r["score"] for r in toxicity_scores(
        spark.createDataFrame(rows, "doc_id long, text string, score int"), network).collect()}
    assert len(got) == len(rows) and got[900] == got[901] == got[902] == 0
    assert sum((got[i] >= 0.7) == (i % 3 == 0) for i in range(300)) >= 294
    assert fit(["only clean"], np.zeros(1, np.int64)) is None


def test_toxic_texts_of_a_small_language_are_learned(spark):
    pick = random.Random(7)
    ends = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in ("n", "r", "st", "l")]

    def text(small, toxic):
        words = [("za" if small else "") + pick.choice(ends) for _ in range(60)]
        for _ in range(3 * toxic):
            words[pick.randrange(60)] = "grobi" + pick.choice(ends) if small else pick.choice(["flegel", "rüpel"])
        return " ".join(words)

    kinds = [(i % 8 == 0, i % 4 < 2 if i % 8 else i % 16 == 0) for i in range(800)]
    network = fit([text(*k) for k in kinds], np.array([k[1] for k in kinds], np.int64))
    rows = [(i, text(True, i % 2 == 0)) for i in range(100)]
    got = {r["id"]: r["score"] >= 0.7 for r in toxicity_scores(spark.createDataFrame(rows, "doc_id long, text string"), network).collect()}
    assert sum(got[i] == (i % 2 == 0) for i in got) >= 95


def test_notices(spark):
    pick = random.Random(3)
    bits = ["CC", "BY", "cc-by", "General", "public", "license", "All rights", "reserved", "é", "1", "x", "CC BY-NC", "."]
    docs = [(i, " ".join(pick.choice(bits) for _ in range(pick.randint(0, 30)))) for i in range(300)]
    docs += [(900, None), (901, ""), (902, "Released undr the MIT licence."), (903, "ends with cc"), (904, "by the way"),
             (905, "Licensed under the Apache License, Version 2.0."), (906, "released the mighty license under")]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n_words int").coalesce(2)
    got = {r["id"]: r for r in licence_notices(frame).collect()}
    for i, text in docs:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = {p: [k for k in range(len(words)) if words[k:k + len(p.split())] == p.split()] for p in PHRASES}
        starts = sorted(k for x in at.values() for k in x)
        r = got[i]
        assert (r["n_words"], r["n_base"]) == (len(words), len(starts))
        assert (r["first_word"], r["last_word"]) == ((starts[0], starts[-1]) if starts else (None, None))
        assert r["base_labels"] == ",".join(sorted(PHRASES[p] for p in PHRASES if at[p]))
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))
    assert got[902]["labels"] == "mit" and 0.8 < got[902]["score"] < 1 and got[905]["labels"] == "apache"
    assert got[905]["notices"][0].asDict() == {"first": 0, "last": 7, "label": "apache"} and got[906]["labels"] == ""


def test_notices_side_by_side(spark):
    notice = "Released under the MIT license"
    docs = [(i, notice) for i in range(6)] + [(6, f"{notice}. {notice}, {notice}"), (7, f"{notice} relesed undr the MIT license"),
                                              (8, "released under the"), (9, "MIT license")]
    got = {r["id"]: [tuple(x) for x in r["notices"]] for r in licence_notices(
        spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)).collect()}
    runs = lambda n: [(5 * k, 5 * k + 4, "mit") for k in range(n)]
    assert got == {i: runs(1) for i in range(6)} | {6: runs(3), 7: runs(2), 8: [], 9: []}


def test_a_licence_name_allows_no_edit(spark):
    docs = [(1, "Released under the MPL license."), (2, "Relased under the MIT lisense."), (3, "Released under the NIT license."),
            (4, "Licensed under the GNU Affero General Public License"), (5, "Licenced under a Creative Commons Attribution"), (6, "x " * 200_000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert {r["id"]: r["labels"] for r in licence_notices(frame).collect()} == {
        1: "mpl", 2: "mit", 3: "", 4: "agpl,gpl", 5: "cc-by", 6: ""}
    assert licence_notices(frame.limit(0)).count() == 0


def test_memory_of_a_fit_is_little_beyond_its_texts(monkeypatch):
    monkeypatch.setattr(toxicity, "PICKS", 1)
    monkeypatch.setattr(toxicity, "STEPS", 1)
    pick = random.Random(5)
    texts = [" ".join(f"w{pick.randint(1, 5000)}" for _ in range(1000)) for _ in range(400)]
    tracemalloc.start()
    try:
        assert fit(texts, np.arange(400) % 2) is not None
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 60 << 20
