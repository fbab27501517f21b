"""Pipeline from raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, sf_dir), where `sf_dir` holds the input tables, and processes the
full output of the previous stage. All but the last preserve the input schema. Every stage treats
null text as empty, never truncates long texts, and returns an empty table for empty input.

The first stage treats duplicate rows identically, and the second keeps one row per id. Ties go to
the smaller id. Extra columns pass through unchanged, whatever their names, until the last stage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termkin.llm.chunked_bpe import encode_documents
from termkin.llm.jobs import DEFAULT_WEIGHTS
from termkin.llm.mixing import cyclic_weights, sample_mix, plan_mix, word_count
from termkin.llm.near_duplicates import drop_near_duplicates
from termkin.llm.repeats import deduplicate_substrings
from termkin.llm.subwords import SubwordTokenizer
from termkin.llm.tables import read_input
from termkin.llm.toxicity import ToxicityModel
from termkin.sources.scratch import checkpoint_iteration


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by their nearest neighbors in `labels`."""
    return ToxicityModel.fit(docs, read_input(spark, sf_dir, "labels")).drop_toxic(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, and drop null ids."""
    return drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all but the first occurrence of each duplicate substring, and recompute `n_chars`."""
    deduplicated = deduplicate_substrings(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source has its target share of words."""
    return sample_mix(
        docs, plan_mix(docs, cyclic_weights(DEFAULT_WEIGHTS), word_count())
    )


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as (doc_id, source, n_tokens, ids), with ids as little-endian 32-bit ints."""
    tokenized = encode_documents(
        docs.select("doc_id", "source", "text"), SubwordTokenizer.load()
    )
    return tokenized.selectExpr(
        "doc_id", "source", "length(ids) DIV 4 AS n_tokens", "ids"
    )


STAGES = [
    ("toxicity", without_toxic),
    ("jaccard_join", without_near_duplicates),
    ("suffix_array_dedup", without_repeats),
    ("source_mixing", mixed),
    ("bpe_encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, checkpointing each result to Parquet for the next stage."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_iteration(docs, partial(stage, spark, sf_dir=sf_dir))
    return docs
