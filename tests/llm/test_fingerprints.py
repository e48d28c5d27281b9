"""Fingerprints against true shares of common shingles. All texts are made up."""

import random

from pyspark.sql import functions as F

from moodflow.llm.fingerprints import as_text, fingerprints, likeness


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_likeness_is_close_to_the_true_share(spark):
    pick = random.Random(4)
    rows = []
    for i in range(300):
        words = [f"W{pick.randrange(5000)}" for _ in range(pick.choice([30, 200, 1500, 20_000] if i % 50 == 0 else [30, 200, 1500]))]
        cut = pick.randrange(len(words))
        other = words[:cut] + [f"n{pick.randrange(5000)}" for _ in range(len(words) - cut)]
        rows.append((i, " ".join(words), " ".join(other)))
    found = fingerprints(spark.createDataFrame(rows, "id long, a string, b string").repartition(4), ["a", "b"])
    errors = []
    for r in found.select("id", likeness("a", "b").alias("x"), F.size("a").alias("n"), F.size("b").alias("m")).collect():
        a, b = (shingles(t) for t in rows[r["id"]][1:])
        assert r["n"] == r["m"] == 16 and 0 <= r["x"] <= 1
        errors.append((r["x"] - len(a & b) / len(a | b), len(a)))
    large = [e for e, size in errors if size > 100]
    assert abs(sum(large) / len(large)) < 0.015 and sum(e * e for e in large) / len(large) < 0.045 ** 2
    assert max(abs(e) for e, _ in errors) < 0.5


def test_equal_short_empty_and_missing_texts(spark):
    texts = ["one two three four five six", "ONE two\tthree four  five six", "one", "two", "", None, " \n ", "é"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "id long, text string, fingerprint int")
    rows = fingerprints(docs)
    assert rows.columns == docs.columns
    pairs = rows.alias("x").join(rows.alias("y"), F.col("x.id") <= F.col("y.id")).select(
        F.col("x.id").alias("i"), F.col("y.id").alias("j"), likeness("x.text", "y.text").alias("p")).collect()
    alike = {(r["i"], r["j"]) for r in pairs if r["p"] > 0.3}
    assert alike == {(i, i) for i in range(8)} | {(0, 1), (4, 5), (4, 6), (5, 6)}
    shown = {r["id"]: r["t"] for r in rows.select("id", as_text("text").alias("t")).collect()}
    assert shown[0] == shown[1] and len(shown[0]) == 256 and shown[4] == shown[5] == ""
    assert fingerprints(docs.limit(0)).count() == 0
