"""Tests that piecewise and cached-chunk encoding exactly match the tokenizers library."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh3_128_digest

from termkin.llm.chunked_bpe import (
    decode_documents,
    encode_documents,
    encode_in_chunks,
    find_shared_chunks,
    split_chunks,
)
from termkin.llm.jobs import subword_round_trip
from termkin.llm.ragged import RaggedArray
from termkin.llm.subwords import ID_DTYPE, SubwordTokenizer
from termkin.llm.texts import share
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    load_sample_texts,
)
from tests.support import data_dir, to_sorted_rows

FRAGMENTS = [
    *(" ", "  ", "\n", "\n\n", "\t", "\r\n", "\x0b", "\x1c", "\x00", "\x7f"),
    *("\u0085", " ", " ", "᠎", " ", " ", " ", "　"),
    *(
        "the",
        "Word",
        "ing",
        "'s",
        "'ll",
        "'",
        "42",
        "...",
        "é",
        "à",
        "数",
        "🙂",
        "a" * 40,
    ),
    *("<|endoftext|>", "<|endof", " " * 40),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join), max_size=5
)


def encode_texts(texts: list[str]) -> RaggedArray:
    return RaggedArray.from_bytes([text.encode() for text in texts])


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_piecewise_and_chunked_encoding_match_whole_text_encoding(
    subwords, plain_ids, texts
):
    expected = [plain_ids(text) for text in texts]
    assert [row.tolist() for row in subwords.encode(encode_texts(texts))] == expected
    assert [
        row.tolist() for row in encode_in_chunks(encode_texts(texts), subwords, {}, 24)
    ] == expected


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260), max_size=12))
def test_decode_matches_library_for_arbitrary_ids(subwords, library, ids):
    row = RaggedArray(np.array(ids, ID_DTYPE), np.array([0, len(ids)]))
    assert subwords.decode(row).to_pylist() == [
        library.decode(ids, skip_special_tokens=False)
    ]


def test_chunk_boundaries_are_independent_of_passage_offset():
    passage = generate_text(0, 8000)
    first, second = (
        set(split_chunks(encode_texts([generate_text(n, n) + passage]), 512).to_bytes())
        for n in (3, 50)
    )
    assert len(first) > 50
    assert len(first - second) <= 2


def test_find_shared_chunks_encodes_only_repeated_chunks_once_each(
    spark, subwords, plain_ids
):
    texts = [
        generate_text(n, 300) + generate_text(n % 5 + 100, 900) for n in range(12)
    ] + [generate_text(50, 100)] * 2
    shared_chunks_df, _ = find_shared_chunks(
        create_documents_df(spark, enumerate(texts)), share(spark, subwords), 128
    )
    assert to_sorted_rows(shared_chunks_df) == sorted(
        (
            xxh3_128_digest(chunk),
            np.array(plain_ids(chunk.decode()), ID_DTYPE).tobytes(),
            count,
        )
        for chunk, count in Counter(
            split_chunks(encode_texts(texts), 128).to_bytes()
        ).items()
        if count > 1
    )


def test_shared_passage_token_ids_are_reused_across_partitions(
    spark, plain_ids, either_route
):
    spy_tokenizer = SubwordTokenizer.load()
    n_encoded_bytes = spark.sparkContext.accumulator(0)
    base_tokenizer = SubwordTokenizer.load()
    spy_tokenizer.encode = lambda batch: n_encoded_bytes.add(
        len(batch.values)
    ) or base_tokenizer.encode(batch)
    texts = [generate_text(n, 10) + generate_text(100, 4000) for n in range(24)]
    encoded_df = encode_documents(
        create_documents_df(spark, enumerate(texts)).repartition(8), spy_tokenizer
    )
    actual = [
        np.frombuffer(ids, ID_DTYPE).tolist()
        for _, ids in to_sorted_rows(encoded_df["doc_id", "ids"])
    ]
    assert actual == [plain_ids(text) for text in texts]
    assert len(texts[0]) < n_encoded_bytes.value < 4 * len(texts[0])


def test_edge_case_rows_round_trip(spark, subwords, plain_ids):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 500) * 200]),
        (3, "one"),
        (None, "no id"),
    ]
    docs_df = create_documents_df(spark, rows)
    result_df = decode_documents(encode_documents(docs_df, subwords), subwords)
    assert result_df.columns == docs_df.columns
    actual = Counter(
        (r.doc_id, r.text, *np.frombuffer(r.ids, ID_DTYPE)) for r in result_df.collect()
    )
    assert actual == Counter(
        (doc_id, text or "", *plain_ids(text)) for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(spark, subwords):
    assert encode_documents(create_documents_df(spark, []), subwords).collect() == []


def test_load_rejects_lossy_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        SubwordTokenizer.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_digests_match_reference_on_sample_documents(spark, plain_ids):
    def compute_digests(text: str) -> tuple:
        ids = np.array(plain_ids(text), ID_DTYPE)
        return len(ids), *(
            hashlib.sha256(data).hexdigest() for data in (ids, text.encode())
        )

    expected = [
        (doc_id, *compute_digests(text))
        for doc_id, text in sorted(load_sample_texts().items())
    ]
    assert to_sorted_rows(subword_round_trip(spark, data_dir("sf0.001"))) == expected
