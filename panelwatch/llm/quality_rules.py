"""Rule-based quality filtering: a table of thresholds compiled into one projection of built-in functions.

The rule types follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    concat_ws,
    explode,
    get,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from panelwatch.llm.frames import WORD, text_or_empty, with_struct_fields, split_words

REPEAT_WINDOW = 8

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by at this are from have
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les des en un du une que est pour qui dans par pas au sur ou
    de la que el en y a los del se las por un para con no una su al lo
    """.split())


class Rule(NamedTuple):
    """A document passes if ``measure``, or ``measure / per``, is between ``least`` and ``most`` inclusive.

    A ratio with a zero denominator passes.
    """

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


BASE_RULES = (
    Rule("too_short", "n_words", least=20),
    Rule("repetitive", "n_repeat_words", per="n_words", most=0.3),
)
RULES = (
    Rule("word_length", "word_chars", per="n_words", least=2.5, most=12),
    Rule("symbols", "n_symbols", per="n_words", most=0.1),
    Rule("stop_words", "n_stop_words", per="n_words", least=0.04),
    Rule("capitals", "n_capitals", per="word_chars", most=0.4),
    Rule("stutter", "n_echo_words", per="n_words", most=0.3),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    Rule("cut_off_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    base_rules: Sequence[Rule] = BASE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the counts from :func:`text_measures`, plus ``base_failed``, ``kept`` and the ``failed_rules`` names.

    ``kept`` is true if the document passes both rule sets. Requires no shuffle or Python UDF.

    Each row is evaluated on its text alone, so null ids, duplicate ids and duplicate rows have no effect.
    Null text is treated as empty: all its counts are 0 and it fails ``too_short``. A ratio equal to a
    threshold passes. Runtime is O(n log n) in the text length. Empty input produces empty output.
    """

    def evaluate_rules(measures: Column) -> Column:
        base_failed, failed = (
            _failed_rules(measures, rule_set)
            for rule_set in (base_rules, [*base_rules, *rules])
        )
        result = measures.withField("base_failed", size(base_failed) > 0)
        return result.withField("kept", size(failed) == 0).withField(
            "failed_rules", failed
        )

    # The single-row explode blocks predicate pushdown, so a later filter on ``kept`` cannot recompute the counts.
    return with_struct_fields(
        docs,
        explode(
            transform(array(text_measures(text_or_empty(), stop_words)), evaluate_rules)
        ),
    )


def text_measures(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return a struct of the counts that rules can reference.

    Words are delimited by ASCII whitespace, and lines without a word are ignored.
    ``word_chars`` counts code points, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the
    duplicates of earlier lines, ``n_echo_words`` the words equal to the previous word, and
    ``n_repeat_words`` the words covered by any eight-word window that occurs more than once in the text.
    """

    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                _has_duplicate_window_hash(words), _count_repeated_words(words)
            ).otherwise(0),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(*sorted(stop_words)))
            ),
            "n_echo_words": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(r"\A\s*+[-*•‣◦]\s"))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.rlike(r"(?:\.\.\.|…)\s*+\z"))
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return _let(
        struct(split_words(text).alias("words"), lines.alias("lines")), compute_counts
    )


def _failed_rules(measures: Column, rules: Sequence[Rule]) -> Column:
    names = []
    for rule in rules:
        value = (
            try_divide(measures[rule.measure], measures[rule.per])
            if rule.per
            else measures[rule.measure]
        )
        names.append(
            when((value < lit(rule.least)) | (value > lit(rule.most)), rule.name)
        )
    return F.filter(array(*names).cast("array<string>"), lambda name: name.isNotNull())


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inlined in a lambda, it would be re-evaluated per element."""
    return transform(array(value), func)[0]


def _map_windows(words: Column, func: Callable[[Column, Column], Column]) -> Column:
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    return transform(
        starts, lambda start: func(F.slice(words, start, REPEAT_WINDOW), start)
    )


def _has_duplicate_window_hash(words: Column) -> Column:
    """Check whether any two windows share a hash. Most texts have no duplicates and can skip the sort."""
    hashes = _let(
        transform(words, lambda word: F.hash(word)),
        lambda word_hashes: _map_windows(word_hashes, _window_hash),
    )
    n_windows = size(words) - REPEAT_WINDOW + 1
    return (n_windows > 1) & (size(array_distinct(hashes)) < n_windows)


def _window_hash(window: Column, _start: Column) -> Column:
    return xxhash64(window)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate windows, found by sorting. Overlapping words are counted once."""

    def find_repeated_starts(windows: Column) -> Column:
        def is_repeated(window: Column, i: Column) -> Column:
            prev_words, next_words = (
                get(windows, i + offset)["words"] for offset in (-1, 1)
            )
            return (window["words"] == prev_words) | (window["words"] == next_words)

        return sort_array(F.filter(windows, is_repeated)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: F.least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def to_window_struct(window: Column, start: Column) -> Column:
        return struct(concat_ws(" ", window).alias("words"), start.alias("start"))

    return _let(
        _let(sort_array(_map_windows(words, to_window_struct)), find_repeated_starts),
        count_covered_words,
    )
