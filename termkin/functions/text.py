"""Text tokenization."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

Tokenizer = Callable[[Column], Column]

_REGEX_METACHARACTERS = set(r".$|()[]{}^?*+\\")


def tokenize(text: Column, pattern: str = " ") -> Column:
    """Split text on a Java regular expression, dropping only trailing empty tokens.

    Nothing is trimmed or lowercased, and leading and interior empty tokens are kept. An empty
    string yields one empty token; a string containing only delimiters yields none.
    """
    if len(pattern) == 1 and pattern not in _REGEX_METACHARACTERS:
        # Trimming a literal delimiter first keeps the entire expression eligible for codegen.
        trimmed = F.rtrim(text, F.lit(pattern))
        terms = F.when(trimmed == "", F.array()).otherwise(F.split(trimmed, pattern))
    else:
        tokens = F.split(text, pattern)
        positions = F.transform(
            tokens, lambda token, i: F.when(token != "", i + 1).otherwise(0)
        )
        terms = F.slice(tokens, 1, F.array_max(positions))
    return F.when(text == "", F.array(text)).otherwise(terms)


def split_on(pattern: str) -> Tokenizer:
    """Return a tokenizer that calls `tokenize` with the given delimiter pattern."""
    return partial(tokenize, pattern=pattern)


on_spaces = split_on(" ")
on_commas = split_on(",")


def folded_words(text: Column) -> Column:
    """Extract runs of letters, marks and numbers from NFC-normalized, lowercased text."""

    # Spark has no built-in Unicode normalization.
    @F.pandas_udf("string")
    def normalize_nfc(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    return F.regexp_extract_all(
        F.lower(normalize_nfc(text)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def token_count(text: Column, tokenizer: Tokenizer = on_spaces) -> Column:
    """Return the number of tokens in the text."""
    return F.array_size(tokenizer(text))


def composite_key(first: Column, second: Column) -> Column:
    """Concatenate two values with an underscore, or return null if either is null."""
    return F.concat(first.cast("string"), F.lit("_"), second.cast("string"))
