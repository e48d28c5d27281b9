"""Conversations, stem pairs and lookups against plain Python. All rows are made up."""

import random
from collections import Counter, defaultdict

from moodflow.operators.conversations import conversation_sentiment
from moodflow.operators.cooccurrence import stem_pairs
from moodflow.plans import common
from moodflow.sources.posts import POSTS_SCHEMA


def test_conversations_equal_union_find(spark):
    pick = random.Random(12)
    ids = list(range(0, 3000, 3))
    posts = [(k, pick.choice([0, 2, 4, 4, None]), i, "d", "q", pick.choice(["a", "A", "b", None]), "t") for k, i in enumerate(ids)]
    posts += [(5000 + k, 0, i, "d", "q", "late", "t") for k, i in enumerate(ids[:50])] + [(9000, 4, None, "d", "q", "z", "t")]
    # A chain of 300 links, a hub, links over missing posts, to itself and to null.
    links = [(ids[i], ids[i + 1]) for i in range(300)] + [(i, 2000_000) for i in ids[400:450]]
    links += [(i, pick.choice([*ids[500:], i, None, 7, 8])) for i in ids[500:700]]
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if b is not None:
            parent[root(a)] = root(b)
    groups, seen = defaultdict(list), set()
    for _, polarity, i, _, _, user, _ in posts:
        if i is not None and i not in seen:
            seen.add(i)
            groups[root(i)].append((i, polarity, user))
    want = {}
    for rows in groups.values():
        if len(rows) > 1:
            pos, neg = (sum(p == code for _, p, _ in rows) for code in (4, 0))
            want[min(rows)[0]] = (len(rows), len({u for *_, u in rows if u is not None}), pos, neg, pos / (pos + neg) if pos + neg else None)
    replies = lambda rows: spark.createDataFrame(rows, "post_id long, reply_to long")
    write = lambda df: common.materialize(spark, df, "test-conversations")
    table = spark.createDataFrame(posts, POSTS_SCHEMA)
    for rows in (links, [(b, a) for a, b in links if b is not None]):
        got = conversation_sentiment(table, replies(rows), write).collect()
        assert {r["conversation_id"]: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    assert conversation_sentiment(table, replies([]), write).count() == 0


def test_stem_pairs(spark):
    pick = random.Random(2)
    texts = [(0, 4, "good day good".split())]
    texts += [(i, pick.choice([0, 4]), pick.choices(["a", "b", "ü", "<user>", "Z", "common"], k=pick.randint(1, 40))) for i in range(1, 150)]
    want = defaultdict(Counter)
    for _, polarity, stems in texts:
        for pair in {tuple(sorted([s, t], key=str.encode)) for i, s in enumerate(stems) for t in stems[i + 1:i + 5] if s != t}:
            want[pair][polarity] += 1
    rows = spark.createDataFrame([(i, p, k, s) for i, p, stems in texts for k, s in enumerate(stems)],
                                 "line_no long, polarity int, pos int, stem string").repartition(7)
    got = stem_pairs(rows).collect()
    assert {(r["stem_a"], r["stem_b"]): (r["pos_docs"], r["neg_docs"]) for r in got} == {p: (n[4], n[0]) for p, n in want.items()}
    assert ("day", "good", 1, 0) in [tuple(r) for r in got] and len(got) == len(want)
