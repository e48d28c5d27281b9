"""Loading, lookup and prediction jobs against plain Python over the small tables."""

import functools
import hashlib
import re

import pytest
from pyspark.sql import functions as F

from moodflow.operators import scoring as sc
from moodflow.plans import common, features, loading, text

N_VAL = 400


@pytest.fixture(scope="module")
def posts(spark, sf_small):
    return spark.read.parquet(f"{sf_small}/posts.parquet").collect()


@pytest.fixture(scope="module")
def small_val(spark):
    """Leaves training rows in the small tables."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(common, "load_datasets", functools.partial(common.load_datasets, n_val=N_VAL))
        yield


def md5(value):
    return hashlib.md5(value.encode()).hexdigest()


def labelled(posts):
    return [r for r in posts if r["polarity"] in (0, 4) and r["tweet"] is not None]


def in_order(posts):
    return sorted(labelled(posts), key=lambda r: (md5(f"42:{r['line_no']}"), r["line_no"]))


def test_labels(spark, sf_small, posts):
    kept = [r for r in posts if r["polarity"] is not None and r["polarity"] != 2]
    assert len(kept) < len(posts) and {r["polarity"] for r in kept} > {0, 4}
    assert sorted(loading.drop_neutral(spark, sf_small).collect()) == sorted(kept)
    got = {tuple(r) for r in loading.binarize_labels(spark, sf_small).collect()}
    assert got == {(r["line_no"], r["polarity"], r["polarity"] // 4) for r in kept}
    got = {tuple(r) for r in loading.select_labeled(spark, sf_small).collect()}
    assert got == {(r["line_no"], r["polarity"] // 4, r["tweet"]) for r in kept}


@pytest.mark.parametrize("n_train, n_val", [(300, 200), (100_000, 1000), (10, 100_000)])
def test_load_datasets(spark, sf_small, posts, n_train, n_val):
    rows = in_order(posts)
    want = {("val", r["line_no"], r["polarity"] // 4, r["tweet"]) for r in rows[:n_val]}
    want |= {("train", r["line_no"], r["polarity"] // 4, r["tweet"]) for r in rows[n_val:n_val + n_train]}
    test = spark.read.parquet(f"{sf_small}/test_posts.parquet").collect()
    want |= {("test", r["line_no"], r["polarity"] // 4, r["tweet"]) for r in labelled(test)}
    got = [tuple(r) for r in common.load_datasets(spark, sf_small, n_train, n_val).select("split", "row_id", "label", "text").collect()]
    assert set(got) == want and len(got) == len(want)


def test_batches_and_preview(spark, sf_small, posts, small_val):
    train = in_order(posts)[N_VAL:]
    ids = [r["line_no"] for r in train]
    want = set()
    for epoch in range(3):
        order = sorted(ids, key=lambda i: (md5(f"42:{epoch}:{i}"), i))
        want |= {(epoch, i, k // 128) for k, i in enumerate(order)}
    got = [tuple(r) for r in loading.assign_batches(spark, sf_small).select("epoch", "row_id", "batch_id").collect()]
    assert set(got) == want and len(got) == len(want) > 3 * 128

    shown = sorted(text.preview_cleaning(spark, sf_small, n_val=N_VAL).collect())
    assert [(r["pos"], r["row_id"], r["text"]) for r in shown] == [(k, r["line_no"], r["tweet"]) for k, r in enumerate(train[:25])]
    assert all(re.fullmatch(r"[a-z<>]*( [a-z<>]+)*", r["clean"].strip()) for r in shown)


def test_lookups(spark, sf_small, posts, small_val):
    vectors = {}
    for r in sorted(spark.read.parquet(f"{sf_small}/vector_lines.parquet").collect()):
        word, *values = re.split(r"[ \t]+", re.sub(r"[ \t\r]+\Z", "", r["line"]))
        if len(values) == 200 and " " not in r["line"]:
            vectors[word] = [float(v) for v in values]
    found = features.lookup_vectors(spark, sf_small).collect()
    assert {r["line_no"] for r in found} <= {r["line_no"] for r in labelled(posts)}
    assert all(r["hit"] == (r["stem"] in vectors) and r["vector"] == vectors.get(r["stem"], [0.0] * 200) for r in found)
    by_post = {}
    for r in found:
        by_post.setdefault(r["line_no"], {})[r["pos"]] = r["stem"]
    assert all(sorted(p) == list(range(len(p))) for p in by_post.values())

    train = {r["line_no"] for r in in_order(posts)[N_VAL:]}
    words = sorted({s for i, p in by_post.items() if i in train for s in p.values()} & vectors.keys(), key=str.encode)
    ids = {w: k for k, w in enumerate(words)}
    got = features.lookup_token_ids(spark, sf_small).collect()
    assert len(got) == len(found) and 0 < len(ids) < len({r["stem"] for r in got})
    assert all(r["token_id"] == ids.get(r["stem"], len(ids)) and r["stem"] == by_post[r["line_no"]][r["pos"]] for r in got)

    table = [vectors[w] for w in words]
    table += [[sum(column) / len(words) for column in zip(*table)], [0.0] * 200]
    rows = features.embed_sequences(spark, sf_small).collect()
    assert len(rows) == 40 * len({r["line_no"] for r in rows})
    for r in rows:
        stems = by_post.get(r["line_no"], {})
        want = ids.get(stems[r["pos"]], len(ids)) if r["pos"] in stems else len(ids) + 1
        assert r["token_id"] == want
        assert max(abs(a - b) for a, b in zip(r["vector"], table[want])) < 1e-9


def test_exactly_half_is_not_positive(spark):
    rows = spark.createDataFrame([(0.5,), (0.5000001,), (0.0,), (1.0,), (None,)], "probability double")
    assert [r[0] for r in rows.select(sc.predicted()).collect()] == [0, 1, 0, 1, None]
    assert rows.filter(F.col("probability") == 0.5).count() == 1
