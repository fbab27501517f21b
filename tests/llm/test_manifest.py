"""Tests for Merkle manifests, against a single-process reference implementation."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from termkin.llm.butterfly import ButterflyMerkleTree
from termkin.llm.jobs import dataset_manifest, verify_documents
from termkin.llm.manifest import LeafSpec, Manifest
from tests.llm.plain_merkle import digest, leaf_of, build_manifest
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    load_sample_table,
    with_conflicting_columns,
)
from tests.support import data_dir, to_sorted_rows, create_df

COLUMN_NAMES = ("doc_id", "text", "lang", "source", "n_chars")

# The last two sources would sort in the opposite order in UTF-16.
SOURCE_SIZES = {
    None: 2,
    "": 1,
    "-": 3,
    "a": 4,
    "b": 9,
    "c": 10,
    "d": 28,
    "￮": 83,
    "🙂": 27,
}


def make_edge_case_rows() -> list[tuple]:
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    texts = [*EDGE_CASE_TEXTS, "long " * 200_000]
    rows = [
        (
            n * 37 % 1000 - 500,
            texts[n] if n < len(texts) else f"Text {n}",
            "en",
            source,
            n or None,
        )
        for n, source in enumerate(sources)
    ]
    duplicate_key_rows = [
        (7000, text, None, "twice", 1) for text in ("one", "two", "two")
    ]
    return [*rows, *duplicate_key_rows, (None, None, None, "twice", None)]


def count_proofs(proofs) -> Counter:
    return Counter((*row[:4], tuple(map(tuple, row[4]))) for row in proofs)


def expected_proof_counts(rows: list[dict], fanout: int = 16) -> Counter:
    return count_proofs(
        (row["doc_id"], *rest) for row, *rest in build_manifest(rows, fanout)
    )


@pytest.mark.parametrize(("fanout", "block_height"), [(2, 2), (3, 1), (16, 1)])
def test_full_and_partial_trees_match_reference(spark, fanout, block_height):
    rows = make_edge_case_rows()
    docs_df = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA)
    ).withColumn("leaf", F.lit(1))
    manifest = Manifest.build(docs_df, trees=ButterflyMerkleTree(fanout, block_height))
    expected = expected_proof_counts(
        [dict(zip(COLUMN_NAMES, row, strict=True)) for row in rows], fanout
    )
    assert count_proofs(manifest.proofs().collect()) == expected
    assert {entry[3] for entry in expected} == {manifest.root()}


def test_only_modified_and_unknown_rows_fail_verification(spark, either_route):
    rows = make_edge_case_rows()
    manifest = Manifest.build(
        create_df(spark, rows, DOCUMENTS_SCHEMA), trees=ButterflyMerkleTree(4, 2)
    )
    modified_rows = [
        (doc_id, text or "", "de", *rest) for doc_id, text, _, *rest in rows[:2]
    ]
    input_rows = [
        *modified_rows,
        *rows[3:],
        (7000, "three", None, "twice", 1),
        (9000, "new", "en", "a", 3),
    ]
    input_df = with_conflicting_columns(create_df(spark, input_rows, DOCUMENTS_SCHEMA))

    results = manifest.verify(input_df).collect()
    assert len(results) == len(input_rows)
    failed = {row.doc_id: row for row in results if not row.verified}
    assert sorted(failed) == sorted([rows[0][0], rows[1][0], 7000, 9000])
    assert sum(row.verified for row in results) == len(input_rows) - 4
    assert failed[rows[0][0]].leaf == leaf_of(
        dict(zip(COLUMN_NAMES, rows[0], strict=True))
    )
    assert failed[9000][1:] == (None, None, None, None, None, False)
    assert to_sorted_rows(manifest.missing(input_df).select("doc_id")) == sorted(
        r[:1] for r in rows[:3]
    )


def test_published_manifest_verifies_sample_documents(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    output_path = str(tmp_path)
    proofs = dataset_manifest(spark, input_dir, output_path).collect()
    assert count_proofs(proofs) == expected_proof_counts(
        load_sample_table("documents", "sf0.01")
    )
    assert verify_documents(spark, input_dir, output_path).filter(
        "verified"
    ).count() == len(proofs)


def test_single_leaf_is_root_and_empty_manifest_has_no_root(spark):
    leaf_spec = LeafSpec(["name", "body"], key="name", source="body")
    df = create_df(spark, [("é", None)], "name string, body string")
    root = digest("2:é-")
    assert to_sorted_rows(Manifest.build(df, leaf_spec).verify(df)) == [
        ("é", root, root, root, [], root, True)
    ]

    empty_manifest = Manifest.build(df.limit(0), leaf_spec)
    assert empty_manifest.root() is None and empty_manifest.proofs().isEmpty()
    assert to_sorted_rows(empty_manifest.verify(df).select("name", "verified")) == [
        ("é", False)
    ]
