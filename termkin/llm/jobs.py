"""Job entry points. Each applies one operator to a full input table and returns per-row results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termkin.llm.alignment import align_tokens, count_links, score_links
from termkin.llm.chat import render_per_speaker, with_loss_masks
from termkin.llm.chunked_bpe import encode_documents
from termkin.llm.language_model import LanguageModel, with_model_ids
from termkin.llm.manifest import Manifest
from termkin.llm.minhash import MinHashDedup
from termkin.llm.mixing import cyclic_weights, sample_mix, plan_mix, word_count
from termkin.llm.near_duplicates import near_duplicate_groups
from termkin.llm.quality import apply_rules
from termkin.llm.repeats import remove_repeated_spans
from termkin.llm.subwords import SubwordTokenizer
from termkin.llm.tables import (
    doc_id_bucket,
    repartition_if_small,
    deduplicate_by_id,
    read_input,
)
from termkin.llm.token_spans import TokenizerPair
from termkin.llm.token_store import TokenStore
from termkin.llm.toxicity import ToxicityModel
from termkin.llm.vector_search import HashIndex
from termkin.llm.word_model import UnigramModel
from termkin.session import session_settings
from termkin.sources.scratch import materialize, release, new_scratch_path

DEFAULT_WEIGHTS = (5.0, 2.0, 1.0)


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Score every document with a self-attention model and with a word unigram baseline.

    One seventh of the documents is `held_out`, and both models are trained on the rest. Scores are
    log10 probabilities; a high per-subword `perplexity` indicates an outlier in the corpus.
    """
    tokenizer = SubwordTokenizer.load(tokenizer_path)
    docs = deduplicate_by_id(
        read_input(spark, data_dir, "documents").select("doc_id", "text")
    )
    docs = repartition_if_small(docs).withColumn("held_out", doc_id_bucket(7) == 2)
    baseline = UnigramModel.fit(docs.filter("NOT held_out"))
    base_scores = baseline.score(docs).withColumnRenamed("score", "base_score")
    release(baseline.counts)
    encoded = materialize(with_model_ids(docs, tokenizer).drop("text"))
    scores = LanguageModel.fit(encoded.filter("NOT held_out"), tokenizer).score(encoded)
    return (
        scores.drop("model_ids")
        .join(base_scores, "doc_id")
        .selectExpr(
            *(
                "doc_id",
                "held_out",
                "n_tokens",
                "n_known",
                f"{baseline.n_tokens}L AS train_tokens",
            ),
            *(
                "base_score",
                "score",
                "n_subwords",
                "pow(10, -score / n_subwords) AS perplexity",
            ),
        )
    )


def token_store_contents(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    tokenizer_path: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the documents as indexed token shards, and read each back by key with a checksum."""
    docs = read_input(spark, data_dir, "documents")
    store_dir = store_path or new_scratch_path(spark)
    store = TokenStore.write(
        docs, store_dir, SubwordTokenizer.load(tokenizer_path), end_id
    )
    return store.read(docs).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the default quality rules.

    `base_failed` flags documents that are too short or too repetitive, regardless of other rules.
    """
    docs = repartition_if_small(
        read_input(spark, data_dir, "documents").select("doc_id", "text")
    )
    return apply_rules(docs).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        "arrays_overlap(failed_rules, array('n_words', 'repeat_word_ratio')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, length: int = 200
) -> DataFrame:
    """Remove all occurrences of repeated passages, including the first, and report what remains."""
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_spans(
        docs, length, keep_first=False, whole_characters=False
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(cut.removed, 0L, (total, run) -> total + run.end - run.start) AS n_removed",
        "bigint(size(cut.removed)) AS n_spans",
        "sha2(cut.kept, 256) AS kept_sha256",
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score every document for toxicity, training without the labels of the `held_out` third.

    To explain the score, each row includes its indicative terms and its nearest labelled example.
    """
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    held_out = doc_id_bucket(3) == 1
    model = ToxicityModel.fit(
        docs, read_input(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs.withColumn("held_out", held_out)).selectExpr(
        "doc_id",
        "held_out",
        "toxicity.score",
        f"int(toxicity.score >= {threshold}D) AS predicted",
        "array_join(toxicity.terms, ' ') AS terms",
        "get(toxicity.neighbors, 0).doc_id AS nearest_id",
        "get(toxicity.neighbors, 0).cosine AS nearest_cosine",
    )


def subword_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode every document to subword ids, decode it again, and return a digest of each form."""
    tokenizer = SubwordTokenizer.load(tokenizer_path)
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, tokenizer, round_trip=True).selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Label every document with the smallest id in its connected component of near duplicates."""
    return near_duplicate_groups(
        read_input(spark, data_dir, "documents"), threshold, width
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the k nearest neighbors of each embedding whose id is a multiple of `query_every`."""
    vectors = read_input(spark, data_dir, "embeddings")
    return HashIndex.build(vectors, k).search(
        vectors.filter(f"vec_id % {query_every} = 0")
    )


def chat_samples(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Render every conversation once per participant, with token ids and loss masks."""
    samples = render_per_speaker(read_input(spark, data_dir, "conversations"))
    return with_loss_masks(samples, SubwordTokenizer.load(tokenizer_path))


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    seed: int = 0,
) -> DataFrame:
    """Mix sources using weights assigned round-robin, and count the words sampled per document.

    Duplicate rows are preserved, and each reports only its own sampled word count.
    """
    docs = read_input(spark, data_dir, "documents").select("doc_id", "source", "text")
    doc_sizes = materialize(
        repartition_if_small(docs).withColumn("size", word_count()).drop("text")
    )
    plan = plan_mix(doc_sizes, cyclic_weights(weights), F.col("size"))
    sampled = sample_mix(doc_sizes, plan, seed).withColumn("is_taken", F.lit(True))
    # Rows with the same (doc_id, source, size) share a random draw, so are sampled equally often.
    totals = (
        sampled.union(doc_sizes.withColumn("is_taken", F.lit(False)))
        .groupBy("doc_id", "source", "size")
        .agg(
            F.expr("count_if(is_taken) AS n_taken"),
            F.expr("count_if(NOT is_taken) AS n_rows"),
        )
        .selectExpr(
            "*", "n_taken DIV n_rows AS copies", "explode(sequence(1L, n_rows))"
        )
        .withColumn("taken", F.col("copies") * F.col("size"))
    )
    targets = plan.selectExpr("source AS planned", "source_size", "target")
    return totals.join(targets, F.expr("source <=> planned")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def dataset_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a Merkle manifest of the documents, and return each one's inclusion proof."""
    manifest = Manifest.build(read_input(spark, data_dir, "documents"))
    return (manifest.write(output) if output else manifest).proofs()


def verify_documents(
    spark: SparkSession, data_dir: str, manifest_path: str
) -> DataFrame:
    """Verify every document against a published manifest. Modified and new documents fail."""
    docs = read_input(spark, data_dir, "documents")
    return Manifest.read(spark, manifest_path).verify(docs).drop("proof")


def tokenizer_alignment(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Align a byte-level BPE (A) with a SentencePiece model (B) on every document.

    Few groups per token, or few links that are the most frequent for their A token, indicate texts
    where one model's outputs transfer poorly to the other.
    """
    tokenizers = TokenizerPair.load(tokenizer_path, model_path)
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    summary_cols = {
        "n_a": F.expr("bigint(length(a_sizes))"),
        "n_b": F.expr("bigint(length(b_sizes))"),
        "groups_sha256": F.expr("if(n_groups = 0, '', sha2(groups, 256))"),
    }
    aligned = (
        align_tokens(docs, tokenizers).withColumns(summary_cols).drop("text", "groups")
    )
    # Token id sequences rarely repeat, so they only compress with a codec that uses entropy coding.
    with session_settings(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
        aligned = materialize(aligned)
    link_counts = count_links(aligned, tokenizers.id_type)
    return score_links(aligned, link_counts, tokenizers.id_type).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def minhash_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.8, width: int = 4
) -> DataFrame:
    """Group near-duplicate documents using an LSH forest, and keep the first of each group."""
    return MinHashDedup(threshold, width).groups(
        read_input(spark, data_dir, "documents")
    )
