"""Tests that substring deduplication matches a brute-force sliding-window search."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termkin.llm.jobs import repeated_passages
from termkin.llm.repeats import remove_repeated_spans, deduplicate_substrings
from termkin.llm.suffix_array import SuffixArray, cut_segments
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    load_sample_texts,
)
from tests.support import data_dir, to_sorted_rows


def brute_force_remove_repeats(
    texts: dict, length: int, keep_first: bool
) -> dict[int, tuple]:
    """Return the retained bytes and removed spans for each document."""
    encoded_texts = {
        doc_id: (text or "").encode() for doc_id, text in sorted(texts.items())
    }
    occurrences_by_window = defaultdict(list)
    removal_masks = {doc_id: bytearray(len(d)) for doc_id, d in encoded_texts.items()}
    for doc_id, text in encoded_texts.items():
        for start in range(len(text) - length + 1):
            occurrences_by_window[text[start : start + length]].append((doc_id, start))
    for occurrences in occurrences_by_window.values():
        for doc_id, start in occurrences[keep_first:] if len(occurrences) > 1 else ():
            removal_masks[doc_id][start : start + length] = b"x" * length
    return {
        doc_id: (
            bytes(
                byte
                for byte, is_removed in zip(encoded_texts[doc_id], mask, strict=True)
                if not is_removed
            ),
            [match.span() for match in re.finditer(b"x+", mask)],
        )
        for doc_id, mask in removal_masks.items()
    }


@settings(deadline=None)
@given(st.lists(st.text("ab\x00", max_size=40), max_size=4), st.integers(8, 12))
def test_segments_cover_all_suffixes_and_longest_factors_match_brute_force(
    texts, length
):
    encoded_texts = [text.encode() for text in (*texts, "ab" * 8)]
    batch = pa.record_batch(
        {"doc_id": range(len(encoded_texts)), "text": encoded_texts}
    )
    segments = cut_segments(batch, length)
    segment_bytes = [
        encoded_texts[doc_id][start : start + n + length - 1]
        for *_, doc_id, start, n in segments
    ]
    table = pa.table({name: segments[name].copy() for name in segments.dtype.names})
    suffix_array = SuffixArray(
        table.append_column("bytes", pa.array(segment_bytes)), length
    )

    windows = [
        text[offset : offset + length]
        for text in encoded_texts
        for offset in range(len(text) - length + 1)
    ]

    def max_common_prefix_length(query: bytes, others: list[bytes]) -> int:
        return max((len(commonprefix([query, other])) for other in others), default=0)

    expected_previous = [
        max_common_prefix_length(window, windows[:n])
        for n, window in enumerate(windows)
    ]
    expected_next = [
        max_common_prefix_length(window, windows[n + 1 :])
        for n, window in enumerate(windows)
    ]
    assert suffix_array.longest_previous_factor().tolist() == expected_previous
    assert suffix_array.longest_next_factor().tolist() == expected_next


@pytest.mark.parametrize("keep_first", [True, False])
def test_spans_match_brute_force_for_edge_cases_and_passage_exceeding_cell_capacity(
    spark, keep_first
):
    passage = generate_text(0, 14)
    base_text = generate_text(1, 150)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(n, n % 9)} {passage[n % 7 :]}{generate_text(n * n, n % 5)}"
            for n in range(10, 150)
        ),
        *(replace_random_words(base_text, n % 3, n) for n in range(12)),
        *(
            f"{n}{base_text[300 : 300 + size]}{n}"
            for n, size in enumerate(range(40, 52))
        ),
        *(
            f"{generate_text(n, 9)}{(generate_text(n * n, 2) * 9)[: 50 + n % 30]}{n}"
            for n in range(200, 260)
        ),
        f"{generate_text(2, 30)} {generate_text(3, 30_000)} {generate_text(2, 30)}",
    ]
    texts = {n * 37 % 1009 - 500: text for n, text in enumerate(texts)}
    docs_df = create_documents_df(
        spark, [*texts.items(), *list(texts.items())[-3:], (None, base_text)]
    )
    result_df = remove_repeated_spans(
        docs_df, 48, keep_first, whole_characters=False, suffixes_per_cell=300
    )
    actual = [
        (r.doc_id, (r.cut.kept, [tuple(span) for span in r.cut.removed]))
        for r in result_df.collect()
    ]
    assert sorted(actual) == list(
        brute_force_remove_repeats(texts, 48, keep_first).items()
    )


def test_removes_later_occurrences_and_preserves_valid_utf8(spark):
    passage = generate_text(0, 40)
    # On each side of the passage, the two multi-byte characters share the adjacent UTF-8 byte.
    rows = [(1, f"é{passage}ä"), (2, f"ĩ{passage}ö"), (3, passage), (4, None), (5, "")]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = deduplicate_substrings(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        rows[0],
        (2, "ĩö"),
        *rows[3:],
    ]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(create_documents_df(spark, [])).collect() == []


def test_repeated_passages_match_brute_force_on_sample_documents(spark):
    texts = load_sample_texts()
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (retained, spans) in brute_force_remove_repeats(
            texts, 200, keep_first=False
        ).items()
        for size in [len(texts[doc_id].encode())]
    ]
    assert to_sorted_rows(repeated_passages(spark, data_dir("sf0.001"))) == expected
