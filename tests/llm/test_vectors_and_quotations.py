"""The vector join against all pairs, and threads rebuilt from quotations (messages are made up)."""

import random

import numpy as np

from moodflow.llm.near_vectors import near_vector_groups
from moodflow.llm.quotations import conversations


def test_groups_equal_all_pairs(spark):
    pick = np.random.default_rng(3)
    rows = []
    for label in (0, 1, None):
        base = pick.normal(size=(12, 20))
        for b in base:
            for scale in (0, 0, 0.1, 0.15, 0.2, 0.2, 0.25):
                rows.append(((b + pick.normal(size=20) * scale).tolist(), label))
    rows += [(pick.normal(size=20).tolist(), 1) for _ in range(60)]
    rows += [(None, 0), ([0.0] * 20, 0), ([float("nan")] * 20, 0), ([None] * 20, 1), ([], 1), ([1.0, 2.0], 1), ([2.0, 4.0], 1)]
    table = [(i * 2 + 1, v, k, 9) for i, (v, k) in enumerate(rows)]
    got = {r["id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_vector_groups(spark.createDataFrame(
        table, "vec_id long, embedding array<float>, label int, grp int").repartition(5)).collect()}
    good = {i: np.array(v, np.float32).astype(float) for i, v, k, _ in table if v and None not in v and k is not None}
    good = {i: v for i, v in good.items() if np.isfinite(v).all() and v.any()}
    label = {i: k for i, _, k, _ in table}
    links = {i: [j for j, w in good.items() if i in good and i != j and label[i] == label[j] and len(w) == len(good[i])
                 and good[i] @ w / np.sqrt(good[i] @ good[i] * (w @ w)) >= 0.98] for i in label}
    least = {i: i for i in label}
    for _ in label:
        least = {i: min([least[i], *(least[j] for j in links[i])]) for i in label}
    assert max(map(len, links.values())) > 3
    assert got == {i: (len(links[i]), least[i], least[i] == i) for i in label}


def test_threads(spark):
    rows = [(1, "Shall we meet?\nOn Monday?"), (2, "On Tue, Ann wrote:\n> Shall we  meet?\n> on monday\n\nYes!\n\nAt noon."),
            (3, "> Yes!\n>\n>> Shall we meet?\n>> On Monday?\nFine."), (4, "> At noon.\nToo late."), (5, "> unknown words\nHello"),
            (6, None), (7, ""), (8, "Shall we meet?\nOn Monday?"), (9, "> > Shall we meet?\n> > On Monday?\n> Fine.\nGood")]
    got = {r["id"]: (r["thread_id"], r["parent"], r["level"], r["body"]) for r in conversations(
        spark.createDataFrame([(*r, 1) for r in rows], "message_id long, text string, level int")).collect()}
    assert got == {1: (1, None, 0, "Shall we meet?\nOn Monday?"), 2: (1, 1, 1, "Yes!\n\nAt noon."), 3: (1, 2, 2, "Fine."),
                   4: (1, 2, 2, "Too late."), 5: (5, None, 0, "Hello"), 6: (6, None, 0, ""), 7: (7, None, 0, ""),
                   8: (8, None, 0, "Shall we meet?\nOn Monday?"), 9: (1, 3, 3, "Good")}
    assert conversations(spark.createDataFrame([], "message_id long, text string")).count() == 0


def test_parents_equal_a_plain_search(spark):
    """Few different passages, so most were written by several messages (all made up)."""
    pick = random.Random(5)
    said = ["yes", "no way", "see you there", "which one do you mean", "ok"]
    mails = {}
    for i in range(150):
        levels = [[pick.choice(said)] + pick.sample(said, pick.choice([0, 0, 1]))]
        if mails and pick.random() < 0.8:
            levels += mails[pick.choice(list(mails))][:pick.choice([1, 2, 2, 3])]
        mails[i * 3] = [list(dict.fromkeys(x)) for x in levels]
    largest = lambda levels, d: max(((len(p.replace(" ", "")), p) for p in levels[d]), key=lambda x: x[0]) if d < len(levels) else None

    def parent(i):
        levels, quoted = mails[i], {}
        for p in levels[1] if len(levels) > 1 else ():
            wrote = [(j, x) for j, x in mails.items() if j < i and p in x[0]]
            agrees = lambda x: 0 if largest(x, 1) != largest(levels, 2) else 1 if largest(x, 2) != largest(levels, 3) else 2
            if wrote:
                author = max((agrees(x), j) for j, x in wrote)[1]
                quoted[author] = quoted.get(author, 0) + len(p.replace(" ", ""))
        return max((size, j) for j, size in quoted.items())[1] if quoted else None

    text = lambda levels: "\n\n".join("> " * d + p + "\n" + "> " * d for d, x in enumerate(levels) for p in x)
    frame = spark.createDataFrame([(i, text(x)) for i, x in mails.items()], "message_id long, text string")
    got = {r["id"]: r["parent"] for r in conversations(frame.repartition(6)).collect()}
    assert got == {i: parent(i) for i in mails}
    assert len({x for x in got.values()}) > 20


def test_a_copied_message_gets_its_own_replies(spark):
    rows = [(1, "Who comes?"), (2, "> Who comes?\n\nI do."), (3, "Who comes?"), (4, "> Who comes?\n\nNot me."),
            (5, "> > Who comes?\n> Not me.\n\nA pity."), (6, "> I do.\n>\n> > Who comes?\n\nGood.")]
    got = {r["id"]: (r["thread_id"], r["parent"]) for r in conversations(
        spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert got == {1: (1, None), 2: (1, 1), 3: (3, None), 4: (3, 3), 5: (3, 4), 6: (1, 2)}


def test_a_long_thread_keeps_its_order(spark):
    rows = [(0, "part 0")] + [(i, f"> part {i - 1}\n\npart {i}") for i in range(1, 70)]
    got = conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r["id"]: (r["thread_id"], r["level"]) for r in got} == {i: (0, i) for i in range(70)}
