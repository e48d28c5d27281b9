"""The near-duplicate join against a comparison of all pairs. All texts are made up."""

import itertools
import random
import re

import pytest

from moodflow.llm.near_text import near_text_groups


def shingles(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        x, y = sets[a], sets[b]
        if x and y and 100 * len(x & y) >= 75 * len(x | y):
            a, b = sorted((root(a), root(b)))
            group[b] = a
    return {i: (len(sets[i]), root(i)) for i in sets}


@pytest.fixture(scope="module")
def corpus():
    pick = random.Random(5)
    word = lambda: "".join(pick.choice("abcdeé") for _ in range(pick.randint(1, 5)))
    rows = []

    def add(text):
        rows.append((len(rows) * 3 + 1, text))

    shared = " ".join(word() for _ in range(40))
    for _ in range(60):
        add(" ".join(word() for _ in range(pick.choice([1, 3, 5, 9, 30, 150, 200, 600]))))
    for _ in range(30):
        add(shared + "\n" + " ".join(word() for _ in range(pick.choice([4, 9, 14, 60, 300]))))
    for length, copies in ((12, 25), (60, 60), (170, 40), (500, 25)):
        base = [word() for _ in range(length)]
        for _ in range(copies):
            text = list(base)
            for _ in range(pick.randint(0, max(1, length // 22))):
                text[pick.randrange(length)] = word()
            add(" ".join(text))
    for odd in (None, "", " \n\t", "A b C", "a B c", "a b c d e", "a b c d e f", "x" * 5000, "y " * 3000):
        add(odd)
    # Three shingles within four, in so many copies that none of the shingles is rare.
    for most, one in ((7, 8), (8, 7)) * 4:
        base = [word() + "z" for _ in range(8)]
        for size in [most] * 5 + [one]:
            add(" ".join(base[:size]))
    return rows


def test_groups_equal_all_pairs(spark, corpus):
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in corpus], "doc_id long, text string, id string, node string")
    got = {r["id"]: (r["n_shingles"], r["component_id"]) for r in near_text_groups(df.repartition(7)).collect()}
    assert got == brute_force(corpus)


def test_empty_table(spark):
    assert near_text_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
