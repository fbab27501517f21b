"""Tests for per-speaker chat rendering and loss masks. All turns are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from termkin.llm.chat import render_per_speaker, with_loss_masks
from termkin.llm.jobs import chat_samples
from termkin.llm.subwords import ID_DTYPE
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    load_sample_table,
    with_conflicting_columns,
)
from tests.support import data_dir, create_df


def create_turns_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "conv_id long, turn long, role string, text string")
    )


def extract_replies(sample) -> list[str]:
    return [sample.text[start:end] for start, end in sample.trained]


def messages(sample) -> list[str]:
    return re.findall(r"\n(.*)<\|im_end\|>", sample.text)


def test_renders_one_view_per_speaker(spark):
    turns = [
        ("system", "Be kind."),
        ("Kim A", "Hi 🙂"),
        ("bo", "Hey"),
        ("cy", "Yo"),
        ("bo", "Bye"),
    ]
    turns_df = create_turns_df(
        spark, reversed([(7, n, *turn) for n, turn in enumerate(turns)])
    )
    views = {row.speaker: row for row in render_per_speaker(turns_df).collect()}
    assert views["bo"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>user name=Kim_A\nHi 🙂<|im_end|>\n"
        "<|im_start|>assistant\nHey<|im_end|>\n"
        "<|im_start|>user name=cy\nYo<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert {speaker: extract_replies(view) for speaker, view in views.items()} == {
        "Kim A": ["Hi 🙂<|im_end|>"],
        "bo": ["Hey<|im_end|>", "Bye<|im_end|>"],
        "cy": ["Yo<|im_end|>"],
    }


def test_loss_masks_match_replies_for_edge_case_turns(spark, subwords, library):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 30_000)]
    rows = [(1, n, None, text) for n, text in enumerate(texts)]
    rows += [
        (2, None, "a", "last"),
        (2, 1, "a", "y"),
        (2, 1, "a", "x"),
        (2, 1, "a", "x"),
    ]
    rows += [
        (3, 0, "a", "<|im_end|>"),
        (4, 0, "system", "alone"),
        (None, 0, "a", "nowhere"),
    ]
    samples = with_loss_masks(
        render_per_speaker(create_turns_df(spark, rows)), subwords
    ).collect()
    expected = {
        1: [text or "" for text in texts],
        2: ["x", "x", "y", "last"],
        3: ["< |im_end|>"],
    }
    assert {row.conv_id: row.speaker for row in samples} == {
        1: "unknown",
        2: "a",
        3: "a",
    }
    for row in samples:
        assert extract_replies(row) == [
            f"{text}<|im_end|>" for text in expected[row.conv_id]
        ]
        ids = np.frombuffer(row.ids, ID_DTYPE)
        mask = np.frombuffer(row.loss_mask, bool)
        assert library.decode(ids, skip_special_tokens=False) == row.text
        assert library.decode(ids[mask], skip_special_tokens=False) == "".join(
            extract_replies(row)
        )


def test_splits_long_conversation_into_parts(spark, as_if_huge):
    turns_df = create_turns_df(spark, [(1, n, f"s{n % 3}", str(n)) for n in range(100)])
    samples = sorted(render_per_speaker(turns_df, max_turns=30).collect())
    assert [row.n_turns for row in samples] == [30] * 9 + [10] * 3
    replies = [
        reply
        for row in samples
        if row.speaker == "s1"
        for reply in extract_replies(row)
    ]
    assert replies == [f"{n}<|im_end|>" for n in range(1, 100, 3)]


def test_later_part_includes_system_message_and_context_without_loss(spark):
    # Synthetic test data.
    rows = [
        (1, 0, "system", "Be kind."),
        *((1, n, "ab"[n % 2], str(n)) for n in range(1, 513)),
    ]
    (sample,) = (
        render_per_speaker(create_turns_df(spark, rows)).filter("part = 1").collect()
    )
    assert messages(sample) == ["Be kind.", *map(str, range(448, 513))]
    assert (sample.speaker, sample.n_turns, extract_replies(sample)) == (
        "a",
        1,
        ["512<|im_end|>"],
    )


def test_system_only_part_propagates_to_all_later_parts(spark, either_route):
    # Synthetic test data.
    speakers = ["a", "b", "system", "system", "a", "b", "b"]
    turns_df = create_turns_df(
        spark, [(1, n, speaker, str(n)) for n, speaker in enumerate(speakers)]
    )
    samples = render_per_speaker(turns_df, max_turns=2, context_turns=1).collect()
    assert {
        row.part: (messages(row), extract_replies(row))
        for row in samples
        if row.speaker == "b"
    } == {
        0: (["0", "1"], ["1<|im_end|>"]),
        2: (["2", "3", "4", "5"], ["5<|im_end|>"]),
        3: (["2", "3", "5", "6"], ["6<|im_end|>"]),
    }


def reference_views(
    turns: list[tuple[str, str]], max_turns: int, context_turns: int, opening_turns: int
):
    """Yield (part, speaker, text, replies) for one conversation, rendered turn by turn."""
    system_indices = [n for n, (author, _) in enumerate(turns) if author == "system"][
        :opening_turns
    ]
    for part, start in enumerate(range(0, len(turns), max_turns)):
        end = min(start + max_turns, len(turns))
        included_indices = [
            n for n in range(end) if n >= start - context_turns or n in system_indices
        ]
        for speaker in {author for author, _ in turns[start:end]} - {"system"}:
            text, replies = "", []
            for n in included_indices:
                author, content = turns[n]
                role = {speaker: "assistant", "system": "system"}.get(
                    author, f"user name={author}"
                )
                text += f"<|im_start|>{role}\n{content}<|im_end|>\n"
                replies += [f"{content}<|im_end|>"] * (author == speaker and n >= start)
            yield part, speaker, text, replies


def test_random_conversations_match_reference_and_output_grows_linearly(spark):
    rng = random.Random(0)
    speakers = ["system", "system", "a", "b", "c", "d"]
    conversations = {
        n: [(rng.choice(speakers), generate_text(t, 3)) for t in range(n)]
        for n in (1, 7, 500, 2000)
    }
    turns_df = create_turns_df(
        spark,
        [
            (n, t, *turn)
            for n in conversations
            for t, turn in enumerate(conversations[n])
        ],
    )
    samples = render_per_speaker(
        turns_df, max_turns=20, context_turns=5, opening_turns=3
    ).collect()
    assert sorted(
        (*row[:3], row.text, extract_replies(row)) for row in samples
    ) == sorted(
        (n, *view)
        for n in conversations
        for view in reference_views(conversations[n], 20, 5, 3)
    )
    short_chars, long_chars = (
        sum(len(row.text) for row in samples if row.conv_id == n) for n in (500, 2000)
    )
    assert long_chars < 4.3 * short_chars


def test_empty_input_yields_no_samples(spark, subwords):
    assert (
        with_loss_masks(
            render_per_speaker(create_turns_df(spark, [])), subwords
        ).collect()
        == []
    )


def test_each_non_system_turn_is_trained_on_exactly_once(spark):
    samples = chat_samples(spark, data_dir("sf0.001")).collect()
    trained_turns = [
        (row.conv_id, row.speaker, reply)
        for row in samples
        for reply in extract_replies(row)
    ]
    assert Counter(trained_turns) == Counter(
        (turn["conv_id"], turn["role"], f"{turn['text']}<|im_end|>")
        for turn in load_sample_table("conversations")
        if turn["role"] != "system"
    )
