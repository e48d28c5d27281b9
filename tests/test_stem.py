"""The staged Spark stemmer against known stems and a plain letter-by-letter version."""

import itertools
import os

from pyspark.sql import functions as F

from moodflow.functions.stem import with_porter_stem
from tests import porter_plain

KNOWN = {
    "happy": "happi", "loving": "love", "cats": "cat", "caresses": "caress",
    "flies": "fli", "dies": "die", "mules": "mule", "denied": "deni", "died": "die",
    "agreed": "agre", "owned": "own", "humbled": "humbl", "sized": "size",
    "meeting": "meet", "stating": "state", "siezing": "siez", "itemization": "item",
    "sensational": "sensat", "traditional": "tradit", "reference": "refer",
    "colonizer": "colon", "plotted": "plot", "feed": "feed", "hopping": "hop",
    "falling": "fall", "filing": "file", "skies": "sky", "dying": "die",
    "<user>": "<user>", "": "", "is": "is", "generalizations": "gener",
}


def _stems(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "token string")
    return {r["token"]: r["stem"] for r in with_porter_stem(df).collect()}


def test_known_stems(spark):
    got = _stems(spark, list(KNOWN))
    assert got == KNOWN


def test_matches_plain_version_on_generated_words(spark):
    letters = "aeiouybcdlmnstz"
    words = {"".join(p) for n in (3, 4) for p in itertools.product(letters, repeat=n)}
    suffixes = ["ational", "tional", "alli", "ousli", "ization", "fulness", "iciti", "ement",
                "ion", "ing", "ed", "ies", "ied", "eed", "sses", "logi", "bli", "ll", "e", "y"]
    words |= {a + s for a in ["hop", "fil", "rel", "geo", "cond", "ab", "x", "tr", "happ", "yy"]
              for s in suffixes}
    words = sorted(words)
    got = _stems(spark, words)
    bad = {w: (got[w], porter_plain.stem(w)) for w in words if got[w] != porter_plain.stem(w)}
    assert not bad, list(bad.items())[:20]
