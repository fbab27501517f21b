"""Tests for the text, vector and hashing column expressions."""

from __future__ import annotations

import hashlib
import itertools
import math

import pytest
from pyspark.sql import functions as F
from termkin.functions.hashing import uniform_draw
from termkin.functions.text import composite_key, folded_words, split_on
from termkin.functions.vectors import cosine_similarity, dot_product, magnitude
from tests.support import create_df


def evaluate(spark, column_fn, texts):
    df = create_df(spark, [(text,) for text in texts], "text string")
    return [value for (value,) in df.select(column_fn(F.col("text"))).collect()]


@pytest.mark.parametrize("pattern", [" ", "[ ]"])
def test_split_on_drops_only_trailing_empty_tokens(spark, pattern):
    cases = {
        "a  b": ["a", "", "b"],
        " a": ["", "a"],
        "a b  ": ["a", "b"],
        "": [""],
        "   ": [],
        "a \n": ["a", "\n"],
        "a\nb\tc d": ["a\nb\tc", "d"],
        None: None,
    }
    assert evaluate(spark, split_on(pattern), cases) == list(cases.values())


@pytest.mark.parametrize("pattern", [",", " ", r"\|", r"[, ]+", ", "])
def test_split_on_matches_java_split_on_short_strings(spark, pattern):
    texts = ["".join(t) for n in range(4) for t in itertools.product("a, |", repeat=n)]
    java_pattern = spark._jvm.java.util.regex.Pattern.compile(pattern)
    assert evaluate(spark, split_on(pattern), texts) == [
        list(java_pattern.split(t)) for t in texts
    ]


def test_folded_words_normalizes_case_punctuation_and_unicode(spark):
    texts = ["Caf\u00e9, No.1!", "cafe\u0301  no 1", "cafe", "--"]
    words = ["caf\u00e9", "no", "1"]
    assert evaluate(spark, folded_words, texts) == [words, words, ["cafe"], []]


def test_composite_key_is_null_if_either_part_is_null(spark):
    df = create_df(spark, [("c", 7), (None, 7), ("c", None)], "a string, b long")
    keys = df.select(composite_key(F.col("a"), F.col("b"))).collect()
    assert [key for (key,) in keys] == ["c_7", None, None]


def test_map_vector_arithmetic(spark):
    left = F.expr("map('a', 3D, 'b', -4D)")
    right = F.expr("map('b', -1D, 'c', 0D)")
    zero = F.expr("map('b', 0D)")
    exprs = [
        dot_product(left, right),
        magnitude(left),
        cosine_similarity(left, right),
        cosine_similarity(left, zero),
    ]
    *values, zero_vector_cosine = spark.range(1).select(*exprs).first()
    assert values == [4.0, 5.0, 0.8]
    assert math.isnan(zero_vector_cosine)


def test_uniform_draw_matches_md5_of_seed_and_key(spark):
    keys = ["0011", "caf\u00e9"]
    expected = [
        int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) / 2**32
        for key in keys
    ]
    assert evaluate(spark, lambda key: uniform_draw(key, 42), keys) == expected
