"""Rule-based quality filtering: a table of thresholds, compiled into one Spark projection.

Runs entirely in the JVM and requires no shuffle. The default thresholds follow Rae et al., "Scaling
Language Models: Methods, Analysis & Insights from Training Gopher" (2021).
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termkin.llm.texts import WORD_PATTERN


class QualityRule(NamedTuple):
    """Inclusive lower and upper bounds on a count or ratio metric."""

    measure: str
    least: float | None = None
    most: float | None = None


DEFAULT_RULES = (
    QualityRule("n_words", least=20),
    QualityRule("mean_word_length", least=3, most=10),
    QualityRule("symbol_ratio", most=0.1),
    QualityRule("stop_word_ratio", least=0.02),
    QualityRule("repeat_word_ratio", most=0.3),
    QualityRule("dup_line_ratio", most=0.3),
    QualityRule("bullet_line_ratio", most=0.9),
    QualityRule("ellipsis_line_ratio", most=0.3),
)

COUNT_COLUMNS = (
    *("n_words", "word_chars", "n_symbols", "n_stop_words", "n_repeat_words"),
    *("n_lines", "n_dup_lines", "n_bullet_lines", "n_ellipsis_lines"),
)

# Maps each ratio to its (numerator, denominator). The ratio is 0 when the denominator is 0.
RATIO_COLUMNS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by this are at from have not
    der die und in den von zu das mit sich des für auf im ist dem nicht ein eine als auch
    de la le et les des en un du une que est pour qui dans par sur au pas avec il
    de la que el en y los se del las un por con una no su para es al lo como
    """.split())

_SYMBOL_PATTERN = "[#*$%&|<>]"
_BULLET_PATTERN = r"\A\s*[-*•‣◦]\s"
_ELLIPSIS_PATTERN = r"(\.\.\.|…)\s*\z"


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
    repeat_window: int = 8,
) -> DataFrame:
    """Add `COUNT_COLUMNS`, `RATIO_COLUMNS`, `failed_rules` and a `kept` flag, computed from `text`.

    Words are delimited by ASCII whitespace. Lines are split on "\\n" and counted only if they
    contain a word; a duplicate line is one that equals an earlier line. A word counts as repeated
    if it is part of a `repeat_window`-word n-gram that occurs at least twice in the text.

    A null text is treated as empty, so all its metrics are 0. Long texts are not truncated. Rows
    are evaluated independently, so duplicate rows and null ids are preserved, and empty input gives
    empty output. Existing columns with the same names as the output columns are replaced.
    """
    unknown = {rule.measure for rule in rules} - {*COUNT_COLUMNS, *RATIO_COLUMNS}
    if unknown:
        raise ValueError(
            f"unknown measures {sorted(unknown)}; there are {[*COUNT_COLUMNS, *RATIO_COLUMNS]}"
        )
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    parsed = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_count(text, F.lit(_SYMBOL_PATTERN)).alias("n_symbols"),
    )
    counts = _evaluate_once(
        parsed, lambda parsed: _counts(parsed, stop_words, repeat_window)
    )
    results = F.transform(
        F.array(counts), lambda counts: _evaluate_rules(counts, rules)
    )
    return docs.drop(*COUNT_COLUMNS, *RATIO_COLUMNS, "failed_rules", "kept").select(
        "*", F.inline(results)
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once even if it is reused in a per-word loop."""
    return F.transform(F.array(value), func)[0]


def _counts(parsed: Column, stop_words: Collection[str], repeat_window: int) -> Column:
    words, lines = parsed["words"], parsed["lines"]
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": parsed["n_symbols"],
        "n_stop_words": F.size(
            F.filter(words, lambda w: F.lower(w).isin(sorted(stop_words)))
        ),
        "n_repeat_words": _count_repeated_words(words, repeat_window),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(_BULLET_PATTERN))
        ),
        "n_ellipsis_lines": F.size(
            F.filter(lines, lambda line: line.rlike(_ELLIPSIS_PATTERN))
        ),
    }
    return F.struct(*(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS))


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by a repeated n-gram. The sort is skipped for texts without one."""

    def find_repeated_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                F.get(sorted_entries, i + step)["window"] for step in (-1, 1)
            )
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts, lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(width))
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_from_ngrams(ngrams: Column) -> Column:
        entries = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
        )
        n_covered = _evaluate_once(
            _evaluate_once(F.sort_array(entries), find_repeated_starts),
            count_covered_words,
        )
        return F.when(
            F.size(F.array_distinct(ngrams)) < F.size(ngrams), n_covered
        ).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(words) - width + 1)
    ngrams = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, width))
    )
    return F.when(
        F.size(words) > width, _evaluate_once(ngrams, count_from_ngrams)
    ).otherwise(0)


def _evaluate_rules(counts: Column, rules: Sequence[QualityRule]) -> Column:
    metrics = {name: counts[name] for name in COUNT_COLUMNS}
    for name, (numerator, denominator) in RATIO_COLUMNS.items():
        metrics[name] = F.coalesce(
            F.try_divide(counts[numerator], counts[denominator]), F.lit(0.0)
        )

    def check_rule(rule: QualityRule) -> Column:
        value = metrics[rule.measure]
        return F.when(
            (value < F.lit(rule.least)) | (value > F.lit(rule.most)), rule.measure
        )

    failed_rules = F.array_compact(
        F.array(*map(check_rule, rules)).cast("array<string>")
    )
    columns = {
        **metrics,
        "failed_rules": failed_rules,
        "kept": F.size(failed_rules) == 0,
    }
    return F.struct(*(value.alias(name) for name, value in columns.items()))
