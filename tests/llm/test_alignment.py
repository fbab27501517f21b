"""Tests for tokenizer alignment, against a reference that aligns full texts byte by byte."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from termkin.llm.alignment import align_tokens, count_links, score_links
from termkin.llm.jobs import tokenizer_alignment
from termkin.llm.token_spans import DEFAULT_MODEL, TokenizerPair
from termkin.sources.scratch import materialize
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    load_sample_texts,
)
from tests.support import data_dir, to_sorted_rows

TEXTS = [
    *EDGE_CASE_TEXTS,
    " ",
    "\nfirst",
    ", then. And,\r\n  more ",
    "𒀀𒀁 ﬁ é 　  x  y",
    "<s> </s> <unk> <0x41>",
    "the mark ▁ for a space",
    "the mark for a space",
    "字" * 500,
    generate_text(1, 30_000),
]
FRAGMENTS = [*" \n\r\t,.'aZ7é🙂𒀀 　▁\x00", "  ", "'s", " the", "<|endoftext|>", "<s>"]


@pytest.fixture(scope="module")
def tokenizers():
    return TokenizerPair.load()


@pytest.fixture(scope="module")
def plain_tokens(library, subwords):
    """Return a function giving each tokenizer's (id, byte length) pairs without using spans."""
    tokenizer_a = type(library).from_str(library.to_str())
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )

    def decode_b_token(token_id: int) -> bytes:
        piece = tokenizer_b.id_to_piece(token_id).replace("▁", " ")
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.encode()
        )

    def tokenize(text: str | None) -> list[list[tuple[int, int]]]:
        a_ids = tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
        encodings = (
            [(token_id, subwords.spellings[token_id].tobytes()) for token_id in a_ids],
            [
                (token_id, decode_b_token(token_id))
                for token_id in tokenizer_b.encode(text or "")
            ],
        )
        if any(
            b"".join(piece for _, piece in tokens) != f" {text}".encode()
            for tokens in encodings
        ):
            return [[], []]
        return [
            [(token_id, len(piece)) for token_id, piece in tokens]
            for tokens in encodings
        ]

    return tokenize


def reference_links(
    a: list[tuple[int, int]], b: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    byte_to_token = (
        [index for index, (_, size) in enumerate(s) for _ in range(size)]
        for s in (a, b)
    )
    return [
        (a[i][0], b[j][0]) for i, j in dict.fromkeys(zip(*byte_to_token, strict=True))
    ]


def reference_groups(a: list[tuple[int, int]], b: list[tuple[int, int]]) -> list[str]:
    a_ends, b_ends = ([*accumulate(size for _, size in tokens)] for tokens in (a, b))
    shared_ends = set(a_ends) & set(b_ends)

    def split_groups(tokens: list[tuple[int, int]], ends: list[int]) -> list[str]:
        delimited = (
            f"{n}{' ' if end in shared_ends else ','}"
            for (n, _), end in zip(tokens, ends)
        )
        return "".join(delimited).split()

    return [
        f"{left}|{right}"
        for left, right in zip(
            split_groups(a, a_ends), split_groups(b, b_ends), strict=True
        )
    ]


def reference_scores(
    links_by_doc: list[list[tuple[int, int]]],
) -> list[tuple[int, int, int]]:
    counts = Counter(link for links in links_by_doc for link in set(links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return [
        (
            len(links),
            sum(counts[x] == max_counts[x[0]] for x in links),
            sum(counts[x] for x in links),
        )
        for links in links_by_doc
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join))
)
def test_refined_spans_match_decoded_bytes(tokenizers, plain_tokens, texts):
    for side, (ids, sizes) in enumerate(
        tokenizers.encode(pa.array(texts, pa.string()))
    ):
        actual = [
            list(zip(row_ids, row_sizes))
            for row_ids, row_sizes in zip(ids, np.split(sizes, ids.offsets[1:]))
        ]
        assert actual == [plain_tokens(text)[side] for text in texts]


@pytest.mark.parametrize("broadcast_links", [0, 40, 2**21])
def test_edge_cases_match_reference_for_any_broadcast_limit(
    spark, plain_tokens, broadcast_links
):
    rows = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "no id")]
    docs_df = create_documents_df(spark, rows).withColumns(
        dict.fromkeys(["totals", "serial"], F.lit(0))
    )
    tokenizers = TokenizerPair.load()
    aligned_df = materialize(align_tokens(docs_df, tokenizers))
    counts_df = count_links(aligned_df, tokenizers.id_type)
    scored_df = score_links(aligned_df, counts_df, tokenizers.id_type, broadcast_links)

    tokens = [plain_tokens(text) for _, text in rows]
    groups = [reference_groups(*encodings) for encodings in tokens]
    scores = reference_scores([reference_links(*encodings) for encodings in tokens])
    actual_df = scored_df.select(
        "doc_id", "groups", "n_groups", "n_links", "n_best", "count_sum"
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter(
        (doc_id, ";".join(doc_groups), len(doc_groups), *score)
        for (doc_id, _), doc_groups, score in zip(rows, groups, scores, strict=True)
    )
    assert to_sorted_rows(scored_df.filter("n_links = 0").select("doc_id")) == [
        (0,),
        (1,),
        (14,),
    ]
    assert scored_df.columns[: len(docs_df.columns)] == docs_df.columns
    assert set(scored_df.select(*CONFLICTING_COLUMN_NAMES).first()) == {"other"}


def test_job_matches_reference_on_sample_documents(spark, plain_tokens):
    tokens = {
        doc_id: plain_tokens(text)
        for doc_id, text in sorted(load_sample_texts().items())
    }
    scores = reference_scores(
        [reference_links(*encodings) for encodings in tokens.values()]
    )
    expected = []
    for (doc_id, (a, b)), score in zip(tokens.items(), scores, strict=True):
        groups = reference_groups(a, b)
        digest = sha256(";".join(groups).encode()).hexdigest() if groups else ""
        expected.append((doc_id, len(a), len(b), len(groups), *score, digest))
    assert to_sorted_rows(tokenizer_alignment(spark, data_dir("sf0.001"))) == expected


def test_empty_corpus_yields_no_links_and_zero_counts(spark):
    tokenizers = TokenizerPair.load()
    aligned_df = align_tokens(create_documents_df(spark, [(1, "one")]), tokenizers)
    counts_df = count_links(aligned_df.limit(0), tokenizers.id_type)
    assert score_links(aligned_df.limit(0), counts_df, tokenizers.id_type).isEmpty()
    scored_df = score_links(aligned_df, counts_df, tokenizers.id_type)
    assert to_sorted_rows(scored_df.select("n_links", "n_best", "count_sum")) == [
        (1, 0, 0)
    ]
