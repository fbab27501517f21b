"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_dir, create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "two words  Änd  more\x1c\u0085 \n\n",
    "it's  <|endoftext|> 数字 12 🙂🙂 \x00",
    "a" * 700,
    "ho " * 300,
]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    count rank key rate copy source_key size score toxicity ids cut cut_of kept n_words start
    root profile shard part speaker name vector code model_ids encoded""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate words from random syllables, so that texts with different seeds share no passage."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu pe ra si to vu wé".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng.getrandbits(32), 1)
    return " ".join(words)


def split_words(text: str | None) -> list[bytes]:
    """Split a text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that collide with operator columns."""
    return with_conflicting_columns(create_df(spark, rows, "doc_id long, text string"))


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Add a placeholder column for each column name that the operators use."""
    return rows.withColumns({name: F.lit("other") for name in CONFLICTING_COLUMN_NAMES})


def load_sample_table(name: str, scale: str = "sf0.001") -> list[dict]:
    """Load a sample table as a list of dicts."""
    return pq.read_table(Path(data_dir(scale), f"{name}.parquet")).to_pylist()


def load_sample_texts(scale: str = "sf0.001") -> dict[int, str]:
    """Load the sample document texts, keyed by `doc_id`."""
    return {row["doc_id"]: row["text"] for row in load_sample_table("documents", scale)}
