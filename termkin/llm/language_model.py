"""Train a small self-attention language model on a full corpus and use it to score texts.

After counting unigrams and bigrams, training makes a single pass over every token. It runs in
stages using federated averaging: each shard of a stage's documents trains from the current weights,
and Spark averages the results (McMahan et al., "Communication-Efficient Learning of Deep Networks
from Decentralized Data", 2017). Documents are assigned to stages and shards by hashing their id, so
the model does not depend on the cluster or on the input file layout.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termkin.llm.attention import Network, NetworkConfig
from termkin.llm.bigrams import assign_embedding_rows, bigram_indices
from termkin.llm.ragged import RaggedArray
from termkin.llm.subwords import SubwordTokenizer
from termkin.llm.tables import deduplicate_by_id
from termkin.llm.texts import (
    blockwise_udf,
    rebatch_by_size,
    share,
    split_words,
    sanitize_text,
)

_SPARSE_VECTOR_SCHEMA = "cell long, value double"

# Batch size in bytes for tokenization. Each distinct word is looked up once per batch.
_ENCODED_BYTES = 2**23


def with_model_ids(docs: DataFrame, tokenizer: SubwordTokenizer) -> DataFrame:
    """Add or replace `model_ids`, the token ids used as model input.

    Each word is ASCII-lowercased, prefixed with one space and split into subwords. An
    end-of-sequence (EOS) token is appended, so null or blank text encodes to just EOS.
    """
    tokenizer_bc = share(docs.sparkSession, tokenizer)
    eos_id = tokenizer.size

    def encode(texts: pa.Array) -> pa.Array:
        vocabulary, words = split_words(texts)
        prefixed_words = pc.binary_replace_slice(vocabulary, 0, 0, " ")
        token_ids = tokenizer_bc.value.encode(RaggedArray.from_binary(prefixed_words))
        token_ids = RaggedArray(
            token_ids.values.astype(_id_dtype(eos_id)), token_ids.offsets
        )
        return token_ids.expand(words).append(eos_id).to_binary()

    return docs.withColumn(
        "model_ids", blockwise_udf(encode, "binary", _ENCODED_BYTES)(sanitize_text())
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `fit` and `score` take the output of `with_model_ids`, ideally persisted."""

    network: Network
    id_type: np.dtype

    @classmethod
    def fit(
        cls,
        encoded_df: DataFrame,
        tokenizer: SubwordTokenizer,
        shape: NetworkConfig = NetworkConfig(),
        n_stages: int = 4,
        rate: float = 0.02,
        tokens_per_shard: int = 2**20,
        seed: int = 0,
    ) -> LanguageModel:
        """Train on every token of every document. Empty input yields a uniform distribution.

        Each stage uses twice as many documents as the previous one, with a decaying learning rate.
        Rows with a null `doc_id` are dropped, and duplicate ids keep the row with the greatest
        `model_ids`. Identical texts with different ids are not deduplicated.
        """
        encoded_df = deduplicate_by_id(
            encoded_df.select("doc_id", "model_ids"), content="model_ids"
        )
        id_type = _id_dtype(tokenizer.size)
        n_rows = shape.n_embeddings
        unigram_counts = _count_tokens_by_index(
            encoded_df, id_type, lambda ids: ids, tokenizer.size + 1
        )
        token_to_row = assign_embedding_rows(unigram_counts, n_rows)
        bigram_counts = _count_tokens_by_index(
            encoded_df,
            id_type,
            lambda ids: bigram_indices(ids, token_to_row, n_rows),
            n_rows**2,
        )
        network = Network.from_counts(
            shape, unigram_counts, bigram_counts.reshape(n_rows, n_rows), seed
        )

        network_bc = share(encoded_df.sparkSession, network)
        weights = network.flat
        n_buckets = 2**n_stages - 1
        bucket = F.pmod(F.xxhash64("doc_id", F.lit(seed)), n_buckets) + 1
        for stage in range(n_stages):
            stage_df = encoded_df.filter(bucket.between(2**stage, 2 ** (stage + 1) - 1))
            n_shards = (
                math.ceil(
                    unigram_counts.sum() * 2**stage / n_buckets / tokens_per_shard
                )
                or 1
            )
            stage_rate = rate / (1 + stage / 2)
            weights = _train_and_average(
                network_bc,
                weights,
                _repartition_by_shard(stage_df, n_shards),
                id_type,
                stage_rate,
                seed + stage,
            )
        network_bc.unpersist()
        return cls(replace(network, flat=weights), id_type)

    def score(self, encoded_df: DataFrame) -> DataFrame:
        """Add or replace `score`, the log10 probability of the whole text, and `n_subwords`.

        A sliding window handles texts of any length. Each token, including EOS, is scored once,
        conditioned on at least `context - stride` preceding tokens, or all of them if fewer exist.
        """
        network_bc = share(encoded_df.sparkSession, self.network)
        id_type = self.id_type

        def score_batch(column: pa.Array) -> pa.Array:
            token_ids = RaggedArray.from_binary(column, id_type)
            return pa.array(token_ids.sums(network_bc.value.log10_chances(token_ids)))

        return encoded_df.withColumns(
            {
                "score": blockwise_udf(score_batch, "double")("model_ids"),
                "n_subwords": F.expr(f"length(model_ids) DIV {id_type.itemsize}"),
            }
        )


def _id_dtype(eos_id: int) -> np.dtype:
    return np.dtype("<u2" if eos_id < 2**16 else "<u4")


def _count_tokens_by_index(
    encoded_df: DataFrame,
    id_type: np.dtype,
    index_fn: Callable[[np.ndarray], np.ndarray],
    size: int,
) -> np.ndarray:
    """Return a fixed-size histogram of the corpus tokens, binned by `index_fn`."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size)
        for batch in rebatch_by_size(batches, "model_ids"):
            token_ids = RaggedArray.from_binary(batch["model_ids"], id_type)
            np.add.at(counts, index_fn(token_ids.values), 1.0)
        yield _to_sparse_batch(counts)

    return _sum_sparse_vectors(
        encoded_df.select("model_ids").mapInArrow(
            count_partition, _SPARSE_VECTOR_SCHEMA
        ),
        size,
    )


def _repartition_by_shard(rows: DataFrame, n_shards: int) -> DataFrame:
    """Add a `shard` column and repartition to one partition per shard."""
    shard = F.pmod(F.hash("doc_id"), n_shards)
    return rows.withColumn("shard", shard).repartitionById(n_shards, "shard")


def _train_and_average(
    network_bc: Broadcast,
    initial_weights: np.ndarray,
    sharded_df: DataFrame,
    id_type: np.dtype,
    rate: float,
    seed: int,
) -> np.ndarray:
    """Train on each shard and average the resulting parameters, weighted by token count."""

    def train_shard(shard: pa.Table) -> pa.Table:
        token_ids = RaggedArray.from_binary(
            shard.sort_by("doc_id")["model_ids"], id_type
        )
        weights, n_tokens = replace(network_bc.value, flat=initial_weights).train(
            [token_ids], rate, seed
        )
        return pa.table(
            _to_sparse_batch(n_tokens * np.append(weights.astype(np.float64), 1))
        )

    sums = _sum_sparse_vectors(
        sharded_df.groupBy("shard").applyInArrow(train_shard, _SPARSE_VECTOR_SCHEMA),
        len(initial_weights) + 1,
    )
    return (sums[:-1] / sums[-1]).astype(np.float32) if sums[-1] else initial_weights


def _to_sparse_batch(vector: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(vector)
    return pa.record_batch({"cell": indices, "value": vector[indices]})


def _sum_sparse_vectors(sparse_df: DataFrame, size: int) -> np.ndarray:
    """Sum per-task sparse vectors into a dense vector whose size is independent of the corpus."""
    sums = sparse_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    vector = np.zeros(size)
    vector[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return vector
