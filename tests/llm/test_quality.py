"""Tests for quality rule metrics, thresholds and the query plan."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from termkin.llm import jobs_sql
from termkin.llm.jobs import quality_verdicts
from termkin.llm.quality import QualityRule, apply_rules
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import (
    assert_same_table,
    data_dir,
    to_sorted_rows,
    run_sql,
    write_tables,
)

VALID_TEXT = f"The {generate_text(1, 30)}"
FAILING_TEXT_BY_RULE = {
    "n_words": f"the {generate_text(1, 18)}",
    "mean_word_length": f"{VALID_TEXT} {'x' * 200}",
    "symbol_ratio": f"{VALID_TEXT} <#|>",
    "stop_word_ratio": generate_text(1, 30),
    "repeat_word_ratio": f"{generate_text(2, 8)} {VALID_TEXT}\t{generate_text(2, 8)}",
    "dup_line_ratio": f"menu\n\n{VALID_TEXT}\n\nmenu",
    "bullet_line_ratio": f"- {VALID_TEXT}\n • more",
    "ellipsis_line_ratio": f"{VALID_TEXT}…\nmore",
}


def test_each_rule_rejects_only_its_failing_text(spark):
    docs_df = create_documents_df(
        spark, enumerate([VALID_TEXT, *FAILING_TEXT_BY_RULE.values()])
    )
    assert to_sorted_rows(
        apply_rules(docs_df).select("doc_id", "kept", "failed_rules")
    ) == [
        (0, True, []),
        *((n, False, [rule]) for n, rule in enumerate(FAILING_TEXT_BY_RULE, 1)),
    ]


def test_custom_thresholds_with_duplicate_rows(spark):
    docs_df = create_documents_df(
        spark, [(1, "a b"), (1, "a b"), (None, "a b c"), (2, "a b c d"), (3, None)]
    )
    result_df = apply_rules(docs_df, [QualityRule("n_words", 2, 3)])
    assert sorted(result_df.columns) == sorted(set(result_df.columns))
    assert to_sorted_rows(result_df.where("kept").select("doc_id")) == [
        (1,),
        (1,),
        (None,),
    ]
    assert apply_rules(docs_df, []).where("kept").count() == 5
    with pytest.raises(ValueError, match="n_vowels"):
        apply_rules(docs_df, [QualityRule("n_vowels", 1)])


def reference_counts(text: str | None) -> tuple[int, ...]:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + i
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len({*lines}),
        len(repeated_positions),
    )


def test_counts_match_reference_on_random_texts(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "a ",
        "b ",
        "a\n",
        "\n",
        "#\t",
        "🙂",
        "\r",
        "<&",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments[: n % 8 + 3], k=n)) for n in range(200)),
    ]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    metrics_df = apply_rules(create_documents_df(spark, enumerate(texts))).select(
        *columns
    )
    assert to_sorted_rows(metrics_df) == [
        (n, *reference_counts(text)) for n, text in enumerate(texts)
    ]


def test_query_plan_has_no_python_udf_or_shuffle(spark, capsys):
    apply_rules(
        spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    ).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_quality_verdicts_match_reference_sql(spark, tmp_path, tables):
    texts = [
        *EDGE_CASE_TEXTS,
        *FAILING_TEXT_BY_RULE.values(),
        "x " * 8,
        "x " * 9,
        f"{generate_text(3, 20_000)} {VALID_TEXT} " * 2,
    ]
    rows = [
        {"doc_id": n, "text": text} for n, text in enumerate(texts) if tables == "odd"
    ]
    input_dir = (
        data_dir("sf0.001")
        if tables == "sample"
        else write_tables(tmp_path, documents=rows)
    )
    expected = run_sql(jobs_sql.QUALITY_VERDICTS, input_dir)
    assert_same_table(quality_verdicts(spark, input_dir).toArrow(), expected)
