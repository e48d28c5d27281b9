"""Fitted models learn, are saved whole, and score later without another fit."""

import dataclasses
import functools

import pytest
from pyspark.sql import functions as F
from moodflow.operators.vocab import unknown_vector


def test_unknown_vector_of_some_words_and_of_none(spark):
    words = spark.createDataFrame([("a", [1.0, 4.0]), ("b", [3.0, 0.0])], "word string, vector array<double>")
    assert [tuple(r) for r in unknown_vector(words).collect()] == [(2, [2.0, 2.0])]
    assert [tuple(r) for r in unknown_vector(words.limit(0)).collect()] == [(0, None)]
