"""Tests that the sketch join finds the same groups as a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from termkin.llm import jobs_sql
from termkin.llm.jobs import near_duplicate_documents
from termkin.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from termkin.llm.parity_sketch import BAND_MASK, PART_DTYPE, ParitySketches
from termkin.llm.ragged import RaggedArray
from termkin.llm.shared_keys import pack_records, to_records
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    split_words,
)
from tests.support import assert_same_table, data_dir, to_sorted_rows, run_sql


def extract_shingles(text: str | None) -> set[tuple]:
    words = split_words(text)
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def brute_force_pairs(texts: dict, threshold_percent: int) -> list[tuple]:
    """Return (id1, id2, similarity) for every pair that meets the Jaccard threshold."""
    shingle_sets = [
        (doc_id, extract_shingles(text)) for doc_id, text in sorted(texts.items())
    ]
    pairs = []
    for (a, first), (b, second) in combinations(shingle_sets, 2):
        n_shared = len(first & second)
        n_union = len(first) + len(second) - n_shared
        if n_shared and 100 * n_shared >= threshold_percent * n_union:
            pairs.append((a, b, round(n_shared / n_union, 6)))
    return pairs


def brute_force_groups(texts: dict, threshold_percent: int) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id) from the connected components of all similar pairs."""
    roots = {doc_id: doc_id for doc_id in texts}
    for a, b, _ in brute_force_pairs(texts, threshold_percent):
        min_root, max_root = sorted((roots[a], roots[b]))
        roots = {
            doc_id: min_root if root == max_root else root
            for doc_id, root in roots.items()
        }
    return sorted(
        (doc_id, len(extract_shingles(text)), roots[doc_id])
        for doc_id, text in texts.items()
    )


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_sets_at_threshold_share_a_join_key_after_worst_case_pruning(threshold):
    sketches = ParitySketches(threshold)
    rng = np.random.default_rng(0)
    for n_union in [*range(1, 60)] * 20 + [*range(60, 700)]:
        union = rng.integers(2**64, size=n_union, dtype=np.uint64)
        n_different = n_union + n_union * -sketches.shared // sketches.of
        n_second_only = rng.integers(n_different + 1)
        first = np.sort(union[n_second_only:])
        second = np.sort(union[: n_union - n_different + n_second_only])
        assert sketches.is_similar(first, second)
        parts = sketches.parts(
            np.arange(2), RaggedArray.from_bytes([bytes(first), bytes(second)], "u8")
        )
        join_keys = [set(), set()]
        is_shared = np.isin(parts["key"], parts["key"][parts["doc_id"] == 0])
        is_shared &= np.isin(parts["key"], parts["key"][parts["doc_id"] == 1])
        # Worst case: rank the keys shared by both sets first so that they are the ones pruned.
        parts = parts[np.lexsort((parts["key"], ~is_shared))]
        for doc_id, band in {
            (doc_id, key & BAND_MASK) for key, doc_id, _ in parts.tolist()
        }:
            band_parts = parts[
                (parts["doc_id"] == doc_id) & (parts["key"] & BAND_MASK == band)
            ]
            join_keys[doc_id].update(
                band_parts["key"][band_parts["n_spare"][0] :].tolist()
            )
        assert join_keys[0] & join_keys[1]


def test_hot_key_is_distributed_across_all_shards():
    keys = np.where(np.arange(30_000) % 3, np.arange(30_000), -1)
    packed = pack_records(
        to_records(PART_DTYPE, key=keys, doc_id=0, n_spare=0), n_shards=10
    )
    shard_sizes = np.bincount(
        packed["shard"], RaggedArray.from_binary(packed["records"], PART_DTYPE).lengths
    )
    assert shard_sizes.sum() == len(keys)
    assert shard_sizes.max() < 1.1 * shard_sizes.mean()


@pytest.mark.parametrize(("percent", "shingles_per_tile"), [(80, 2**11), (50, 2**19)])
def test_groups_match_brute_force_for_edge_cases_chains_and_large_groups(
    spark, percent, shingles_per_tile
):
    base_text = generate_text(1, 120)
    long_text = generate_text(2, 30_000)
    chain_words = generate_text(3, 400).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(replace_random_words(base_text, n % 7, n) for n in range(150)),
        *(
            f"{generate_text(n, n % 60)} {generate_text(4, 80)}"
            for n in range(100, 160)
        ),
        *(" ".join(chain_words[n : n + 94]) for n in (0, 10, 20, 31, 41, 51, 62, 200)),
        *(
            " ".join(chain_words[300 : 300 + n])
            for n in (3, 4, 5, 6, 8, 9, 20, 24, 30, 36, 44)
        ),
        *(replace_random_words(long_text, n, n) for n in (0, 500, 2000)),
    ]
    texts = {n * 37 % 1009 - 500: text for n, text in enumerate(texts)}
    docs_df = create_documents_df(
        spark, [*texts.items(), *list(texts.items())[:30], (None, base_text)]
    )
    groups_df = near_duplicate_groups(
        docs_df, percent / 100, shingles_per_tile=shingles_per_tile
    )
    assert to_sorted_rows(groups_df.drop("original_id")) == brute_force_groups(
        texts, percent
    )


def test_join_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = {
        n: replace_random_words(generate_text(n % 3, 125 + n % 11), 1 + n % 4, n)
        for n in range(90)
    }
    docs_df = create_documents_df(
        spark, [*texts.items(), (90, texts[7].replace(" ", "\n")), (91, None)]
    )
    pairs_df, members_df = find_similar_pairs(docs_df, shingles_per_tile=2**11)
    assert to_sorted_rows(pairs_df) == brute_force_pairs(texts, 80) != []
    assert to_sorted_rows(
        members_df.filter("doc_id != original_id").drop("n_shingles")
    ) == [(90, 7)]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_groups_match_reference_sql_on_sample_documents(spark):
    input_dir = data_dir("sf0.001")
    expected = run_sql(jobs_sql.NEAR_DUPLICATE_DOCUMENTS, input_dir)
    assert_same_table(near_duplicate_documents(spark, input_dir).toArrow(), expected)
