"""Vocabulary, embedding table, pooling and id sequences on a hand-traced example,
plus the evaluation examples and ordering laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodflow.operators import evaluation as ev
from moodflow.operators import features as feat
from moodflow.operators.ordering import rank_by_key, seeded_hash
from moodflow.plans import common
from moodflow.plans.features import fit_vocabulary

# Two-dimensional vectors; 'happy' stems to 'happi', which has no vector.
VECTORS = [("good", [1.0, 2.0]), ("day", [3.0, 0.0]), ("happy", [9.0, 9.0]),
           ("<user>", [2.0, 4.0])]
TRAIN = [(1, "good day"), (2, "@bob happy")]
OTHER = [(3, "?!"), (4, "good good day day good")]


@pytest.fixture(scope="module")
def example(spark):
    vectors_df = spark.createDataFrame(VECTORS, "word string, vector array<double>")
    vectors = common.Vectors(vectors_df, 2)
    texts = spark.createDataFrame(
        [(i, "train", t) for i, t in TRAIN] + [(i, "val", t) for i, t in OTHER],
        "row_id long, split string, text string")
    tokens = common.clean_and_stem(spark, texts, ["split", "row_id"])
    vocab = fit_vocabulary(spark, tokens.stemmed.filter(F.col("split") == "train"), vectors)
    return vectors, tokens, vocab


def test_vocabulary_and_table(example):
    _, _, vocab = example
    assert vocab.size == 3
    rows = {r["token_id"]: (r["word"], r["kind"], r["vector"]) for r in vocab.table.collect()}
    assert rows == {0: ("<user>", "word", [2.0, 4.0]), 1: ("day", "word", [3.0, 0.0]),
                    2: ("good", "word", [1.0, 2.0]), 3: (None, "unk", [2.0, 2.0]),
                    4: (None, "pad", [0.0, 0.0])}


def test_mean_pool(example):
    vectors, tokens, _ = example
    pooled = feat.mean_pool(tokens.cleaned, tokens.dictionary, vectors.table, ["split", "row_id"], 2)
    got = {r["row_id"]: [round(x, 9) for x in r["features"]] for r in pooled.collect()}
    assert got == {1: [2.0, 1.0], 2: [1.0, 2.0], 3: [0.0, 0.0], 4: [1.8, 1.2]}


def test_encode_sequences(example):
    _, tokens, vocab = example
    seqs = feat.encode_sequences(tokens.cleaned, tokens.dictionary, vocab.ids, ["split", "row_id"],
                                 vocab.size, pad_length=4)
    got = {r["row_id"]: r["token_ids"] for r in seqs.collect()}
    assert got == {1: [2, 1, 4, 4], 2: [0, 3, 4, 4], 3: [3, 4, 4, 4], 4: [2, 2, 1, 1]}


METRIC_ROWS = [(1, 1, 0.9), (2, 1, 0.5), (3, 0, 0.6), (4, 0, 0.2), (5, 1, 0.8)]


def test_exact_metrics_example(spark):
    df = spark.createDataFrame([("s", i, y, p) for i, y, p in METRIC_ROWS],
                               "split string, row_id long, label int, probability double")
    r = ev.exact_metrics(df).first()
    assert round(r["loss"], 6) == 0.432217
    assert (round(r["accuracy"], 6), round(r["precision"], 6), round(r["recall"], 6),
            round(r["f1"], 6)) == (0.6, 0.666667, 0.666667, 0.666667)


def test_batch_mean_metrics_example(spark):
    df = spark.createDataFrame([("s", i, y, p, (i - 1) // 2) for i, y, p in METRIC_ROWS],
                               "split string, row_id long, label int, probability double, batch long")
    r = ev.batch_mean_metrics(df).first()
    assert r["n_batches"] == 3
    assert [round(r[m], 6) for m in ev.METRICS] == [0.397372, 0.666667, 0.666667, 0.5, 0.555556]


def test_rank_is_dense_and_partitioning_free(spark):
    base = spark.range(0, 5000).withColumnRenamed("id", "line_no")
    results = []
    for parts in (1, 7):
        df = base.repartition(parts).withColumn("_key", seeded_hash(42, "line_no"))
        ranked = rank_by_key(df, "_key", "line_no", "pos", prefix_len=2)
        results.append({r["line_no"]: r["pos"] for r in ranked.collect()})
    assert results[0] == results[1]
    assert sorted(results[0].values()) == list(range(5000))
    ordered = sorted(range(5000), key=lambda i: (__import__("hashlib").md5(f"42:{i}".encode())
                                                  .hexdigest(), i))
    assert [results[0][i] for i in ordered] == list(range(5000))


def test_split_is_exact_and_disjoint(spark):
    rows = [(i, 0 if i % 3 else 4, f"text {i}") for i in range(300)]
    posts = spark.createDataFrame(rows, "line_no long, polarity int, tweet string")
    cut = common.split_train_val(posts, n_train=100, n_val=50).collect()
    splits = [r["split"] for r in cut]
    assert splits.count("val") == 50 and splits.count("train") == 100
    assert len({r["row_id"] for r in cut}) == 150
    small = common.split_train_val(posts.limit(120), n_train=100, n_val=50).collect()
    assert [r["split"] for r in small].count("val") == 50


def test_cnn_scores_equal_the_network_on_the_whole_table(spark):
    import numpy as np

    from moodflow.operators import nn
    from moodflow.operators import scoring as sc

    rng = np.random.default_rng(3)
    shapes, fan = nn.cnn_shapes(4, (1, 2, 3), 2)
    params = nn.init_uniform(rng, shapes, fan)
    emb = rng.normal(size=(6, 4))
    emb[5] = 0.0
    table = spark.createDataFrame(
        [(i, None if i >= 4 else f"w{i}", "pad" if i == 5 else ("unk" if i == 4 else "word"),
          [float(x) for x in emb[i]]) for i in range(6)],
        "token_id int, word string, kind string, vector array<double>")
    seqs = spark.createDataFrame(
        [(i, [int(t) for t in rng.integers(0, 6, size=7)]) for i in range(20)] + [(99, None)],
        "row_id long, token_ids array<int>")
    got = {r["row_id"]: r["probability"] for r in sc.cnn_outputs(spark, seqs, params, table, ["row_id"]).collect()}
    assert got.pop(99) is None
    rows = {r["row_id"]: r["token_ids"] for r in seqs.filter("token_ids is not null").collect()}
    want = nn.cnn_forward(params, emb, np.array(list(rows.values())))[0]
    assert got == pytest.approx(dict(zip(rows, want)), abs=1e-12)


def test_perceptron_probability_by_hand(spark):
    import math

    import numpy as np

    from moodflow.operators import scoring as sc

    params = {"mlp.hidden0.weight": np.array([[1.0, -1.0]]), "mlp.hidden0.bias": np.array([0.5]),
              "mlp.out.weight": np.array([[2.0]]), "mlp.out.bias": np.array([-1.0])}
    df = spark.createDataFrame([(1, [0.5, 1.0]), (2, [2.0, 0.0]), (3, None)], "row_id long, features array<double>")
    got = {r["row_id"]: r["probability"] for r in sc.mlp_probabilities(spark, df, params, ["row_id"]).collect()}
    # The first row's hidden value is tanh(0), so its output is the bias.
    want = {1: 1 / (1 + math.e), 2: 1 / (1 + math.exp(1 - 2 * math.tanh(2.5))), 3: None}
    assert got == pytest.approx(want)


def test_nearest_words_do_not_depend_on_tiles(spark, monkeypatch):
    import numpy as np

    from moodflow.operators import neighbours

    rng = np.random.default_rng(4)
    words = [f"w{i:02d}" for i in range(30)]
    vecs = rng.normal(size=(30, 3))
    vecs[7] = 0.0  # an all-zero candidate is skipped
    cand = spark.createDataFrame([(w, [float(x) for x in v]) for w, v in zip(words, vecs)],
                                 "word string, vector array<double>")
    queries = cand.filter("word < 'w10'")
    whole = neighbours.nearest_words(spark, queries, cand, 3).collect()
    monkeypatch.setattr(neighbours, "TILE_ROWS", 4)
    tiled = neighbours.nearest_words(spark, queries, cand, 3).collect()
    key = lambda r: (r["word"], r["rank"])
    a = sorted(((r["word"], r["rank"], r["neighbour"], round(r["cosine"], 12)) for r in whole))
    b = sorted(((r["word"], r["rank"], r["neighbour"], round(r["cosine"], 12)) for r in tiled))
    assert a == b and len(a) == 9 * 3
    # Brute force for one word.
    unit = vecs / np.where(np.linalg.norm(vecs, axis=1, keepdims=True) == 0, 1,
                           np.linalg.norm(vecs, axis=1, keepdims=True))
    sims = [(-(unit[0] @ unit[j]), words[j]) for j in range(30) if j not in (0, 7)]
    want = [w for _, w in sorted(sims)[:3]]
    assert [r["neighbour"] for r in sorted(whole, key=key) if r["word"] == "w00"] == want
    del key


def test_rank_by_order_matches_sorted(spark):
    import random

    from moodflow.operators.ordering import rank_by_order

    rnd = random.Random(11)
    rows = [("".join(rnd.choice("abcé") for _ in range(rnd.randint(1, 4))) + str(i),
             rnd.choice([1, 1, 1, 2, 3, 7, 40])) for i in range(500)]
    df = spark.createDataFrame(rows, "stem string, n long")
    ranked = rank_by_order(df, [F.col("n").desc(), F.col("stem").asc()], "rank")
    got = {r["stem"]: r["rank"] for r in ranked.collect()}
    ordered = sorted(rows, key=lambda r: (-r[1], r[0].encode("utf-8")))
    assert got == {stem: i for i, (stem, _) in enumerate(ordered)}


def test_lookups_shuffle_no_row_per_position(spark):
    table = spark.createDataFrame([(i, [float(i)] * 200) for i in range(3)], "token_id int, vector array<double>")
    seqs = spark.createDataFrame([(1, [0, 2, 2]), (2, [1, 0, 7])], "line_no long, token_ids array<int>")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = feat.embed_sequences(seqs, table, ["line_no"])
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        got = {(r["line_no"], r["pos"]): r["vector"] and r["vector"][0] for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert got == {(1, 0): 0.0, (1, 1): 2.0, (1, 2): 2.0, (2, 0): 1.0, (2, 1): 0.0, (2, 2): None}


def test_common_vectors_do_not_travel_with_the_blocks(spark, monkeypatch):
    """With many blocks, the most frequent words' vectors are shared; means stay the same."""
    from moodflow.operators import blocks

    monkeypatch.setattr(blocks, "COMMON_ITEMS", 3)
    words = [f"w{i}" for i in range(9)]
    texts = [(i, [words[i % 2], words[0], words[i % 9], "none"]) for i in range(400)] + [(400, None)]
    rows = spark.createDataFrame(texts, "row_id long, tokens array<string>")
    table = spark.createDataFrame([(w, [float(i), 1.0]) for i, w in enumerate(words)], "item string, vector array<double>")
    dealt = rows.selectExpr("row_id % 4 as block", "tokens as items")
    assert "w0" in blocks.common_vectors(dealt, table)["item"].to_pylist()
    assert blocks.common_vectors(dealt, table).num_rows <= 3
    total = lambda places, sizes, vectors: np.add.reduceat(vectors[places], np.cumsum(sizes) - sizes, axis=0)
    field = T.StructField("total", T.ArrayType(T.DoubleType()))
    found = blocks.map_with_vectors(rows, ["row_id"], "tokens", table, 2, total, field, block_rows=5).collect()
    want = {i: t and [float(sum(words.index(w) for w in t[:3])), 3.0] for i, t in texts}
    assert {r["row_id"]: r["total"] for r in found} == want


def test_tokens_get_the_vector_of_their_stem(spark):
    tokens = spark.createDataFrame([(1, 0, "days"), (1, 1, "none"), (2, 0, "day")], "line_no long, pos int, token string")
    stems = spark.createDataFrame([("days", "day"), ("day", "day"), ("none", "none")], "token string, stem string")
    vectors = spark.createDataFrame([("day", [3.0, 1.0])], "word string, vector array<double>")
    got = {(r["line_no"], r["pos"]): (r["stem"], r["hit"], r["vector"]) for r in
           feat.lookup_vectors(tokens, stems, vectors, 2).collect()}
    assert got == {(1, 0): ("day", True, [3.0, 1.0]), (1, 1): ("none", False, [0.0, 0.0]), (2, 0): ("day", True, [3.0, 1.0])}
