"""Tests that token shards store the exact corpus and that index lookups match only stored documents."""

from __future__ import annotations

import zlib
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termkin.llm.jobs import token_store_contents
from termkin.llm.perfect_hash import PerfectHash
from termkin.llm.subwords import ID_DTYPE
from termkin.llm.token_files import TokenReader
from termkin.llm.token_store import TokenStore
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    load_sample_texts,
)
from tests.support import data_dir, to_sorted_rows, create_df

EOS_TOKEN_ID = 50_256
TEXTS = {
    **dict(enumerate(EDGE_CASE_TEXTS)),
    **{7 * n: generate_text(n, 40) for n in range(10, 200)},
    -(2**63): generate_text(1, 500) * 100,
    2**63 - 1: "last",
}


@pytest.fixture(scope="module")
def folder(spark, subwords, tmp_path_factory):
    path = tmp_path_factory.mktemp("token store")
    rows = [*TEXTS.items(), (3, "one"), (3, "a smaller text"), (None, "no id")]
    TokenStore.write(
        create_documents_df(spark, rows),
        str(path),
        subwords,
        EOS_TOKEN_ID,
        keys_per_part=30,
    )
    return path


@settings(deadline=None)
@given(st.sets(st.integers(-(2**63), 2**63 - 1), max_size=300))
def test_hash_is_minimal_and_perfect(keys):
    keys = np.array(list(keys), np.int64)
    perfect_hash = PerfectHash.from_bytes(PerfectHash.build(keys).to_bytes())
    assert sorted(perfect_hash.slots(keys)) == list(range(len(keys)))


def test_serialized_hash_uses_few_bits_per_key():
    assert 8 * len(PerfectHash.build(np.arange(100_000)).to_bytes()) < 3.5 * 100_000


def test_shards_contain_raw_token_ids_in_doc_id_order(folder, plain_ids):
    files = sorted(folder.glob("tokens/*.bin"))
    stored_ids = np.frombuffer(b"".join(file.read_bytes() for file in files), "<u2")
    assert len(files) > 1
    assert stored_ids.tolist() == [
        i for key in sorted(TEXTS) for i in (*plain_ids(TEXTS[key]), EOS_TOKEN_ID)
    ]


def test_reader_looks_up_single_documents_without_spark(folder, plain_ids):
    reader = TokenReader(str(folder))
    for doc_id, text in TEXTS.items():
        assert reader.get(doc_id).tolist() == [*plain_ids(text), EOS_TOKEN_ID]
    assert all(reader.get(doc_id) is None for doc_id in range(2000, 2500))


def test_read_returns_only_requested_keys(spark, folder, plain_ids):
    keys_df = create_df(
        spark, [(0,), (70,), (70,), (71,), (84,), (None,)], "doc_id long"
    )
    actual = TokenStore(spark, str(folder)).read(keys_df).collect()
    assert sorted(
        (r.doc_id, np.frombuffer(r.ids, ID_DTYPE).tolist()) for r in actual
    ) == [(doc_id, [*plain_ids(TEXTS[doc_id]), EOS_TOKEN_ID]) for doc_id in (0, 70, 84)]


def test_write_rejects_existing_store(spark, subwords, folder):
    with pytest.raises(FileExistsError):
        TokenStore.write(
            create_documents_df(spark, []), str(folder), subwords, EOS_TOKEN_ID
        )


def test_write_rejects_directory_with_unrelated_files(spark, subwords, tmp_path):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(FileExistsError):
        TokenStore.write(
            create_documents_df(spark, []), str(tmp_path), subwords, EOS_TOKEN_ID
        )


def test_interrupted_write_is_unreadable_and_can_be_retried(
    spark, subwords, plain_ids, tmp_path
):
    store_dir = str(tmp_path)
    with patch(
        "termkin.sources.store.create_marker", side_effect=OSError
    ), pytest.raises(OSError):
        TokenStore.write(
            create_documents_df(spark, [(1, "old"), (2, "gone")]),
            store_dir,
            subwords,
            EOS_TOKEN_ID,
        )
    assert list(tmp_path.glob("tokens/*.bin"))
    with pytest.raises(FileNotFoundError):
        TokenReader(store_dir)
    with pytest.raises(FileNotFoundError):
        TokenStore(spark, store_dir)

    TokenStore.write(
        create_documents_df(spark, [(1, "new words")]),
        store_dir,
        subwords,
        EOS_TOKEN_ID,
    )
    assert TokenReader(store_dir).get(1).tolist() == [
        *plain_ids("new words"),
        EOS_TOKEN_ID,
    ]
    assert TokenReader(store_dir).get(2) is None


def test_empty_store_returns_no_documents(spark, subwords, tmp_path):
    store = TokenStore.write(
        create_documents_df(spark, []), str(tmp_path), subwords, EOS_TOKEN_ID
    )
    assert store.read(create_documents_df(spark, [(1, "")])).collect() == []
    assert TokenReader(str(tmp_path)).get(1) is None


def test_checksums_match_reference_on_sample_documents(spark, plain_ids):
    expected, offset = [], 0
    for doc_id, text in sorted(load_sample_texts().items()):
        ids = np.array([*plain_ids(text), 2], ID_DTYPE)
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert to_sorted_rows(token_store_contents(spark, data_dir("sf0.001"))) == expected
