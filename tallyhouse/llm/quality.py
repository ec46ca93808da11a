"""Text quality filters: threshold rules compiled into a single projection of built-in expressions.

Requires no shuffle and runs no Python on the executors. Most default thresholds follow Rae et al.,
"Scaling Language Models" (2021).
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    length,
    lit,
    lower,
    ltrim,
    regexp_count,
    right,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import let, text_or_empty, split_into_words


class Rule(NamedTuple):
    """Inclusive bounds on one of a text's counts, or on its ratio to the count ``per``."""

    name: str
    counted: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


BASE_RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repeated_phrases", "n_repeat_words", "n_words", most=0.5),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", least=3, most=10),
    Rule("symbols", "n_symbols", "n_words", most=0.1),
    Rule("letterless_words", "n_letterless_words", "n_words", most=0.2),
    Rule("shouting", "n_capitals", "word_chars", most=0.4),
    Rule("few_stop_words", "n_stop_words", "n_words", least=0.01),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.4),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    Rule("cut_off_lines", "n_ellipsis_lines", "n_lines", most=0.3),
)

# Common stop words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the be to of and that have with a in is it for was on as by this are at from
    der die das und den von zu mit sich des auf für nicht im ist dem ein eine
    de la le et les en un du une que pour est dans qui au par sur pas avec
    el y los las se del por con no su una es para al lo
    """.split())

_PHRASE_WORDS = 3


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add a ``counts`` struct, the names of the ``failed_rules`` and a ``kept`` flag to every row.

    Rules can reference these counts: ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (any of ``#*$%&|<>``), ``n_capitals``, ``n_letterless_words``, ``n_stop_words``,
    ``n_repeat_words`` (words in a trigram that occurs more than once), ``n_lines``
    (non-blank lines), ``n_dup_lines`` (duplicates of an earlier line), ``n_bullet_lines`` and
    ``n_ellipsis_lines``.

    Null text is treated as empty, and a ratio with a zero denominator never fails a rule. Bounds are
    inclusive. Texts are never truncated, duplicate rows are evaluated independently, and empty input
    produces empty output. Existing columns with any of the three output names are replaced.
    """
    # Use a generator so the counts are evaluated once per row. Spark would inline a plain column's
    # expression into every downstream filter that references it.
    with_counts = docs.drop("counts", "failed_rules", "kept").select(
        struct("*").alias("row"),
        explode(array(_text_counts(text_or_empty(), stop_words))).alias("counts"),
    )
    rule_results = array(*(when(_violates_rule(rule), rule.name) for rule in rules))
    failed_rules = array_compact(rule_results.cast("array<string>"))
    return with_counts.select(
        "row.*",
        "counts",
        failed_rules.alias("failed_rules"),
        (size(failed_rules) == 0).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule, with all columns unchanged."""
    wrapped = docs.select(struct("*").alias("document"), "text")
    return (
        evaluate_quality(wrapped, rules, stop_words).filter("kept").select("document.*")
    )


def _violates_rule(rule: Rule) -> Column:
    counts = col("counts")
    value = counts[rule.counted]
    if rule.per:
        value = try_divide(value, counts[rule.per])
    return (value < lit(rule.least)) | (value > lit(rule.most))


def _text_counts(text: Column, stop_words: Collection[str]) -> Column:
    def count_matching(items: Column, predicate: Callable[[Column], Column]) -> Column:
        return size(F.filter(items, predicate))

    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_letterless_words": regexp_count(text, lit(r"(?<!\S)[^\s\p{L}]++(?!\S)")),
            "n_stop_words": count_matching(
                words, lambda word: lower(word).isin(sorted(stop_words))
            ),
            "n_repeat_words": _count_words_in_repeated_phrases(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": count_matching(
                lines, lambda line: _line_prefix(line).rlike(r"[-*•‣◦]\s")
            ),
            "n_ellipsis_lines": count_matching(
                lines, lambda line: _line_suffix(line).rlike(r"(\.{3}|…)$")
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        struct(split_into_words(text).alias("words"), non_blank_lines.alias("lines")),
        compute_counts,
    )


def _line_prefix(line: Column) -> Column:
    return substring(ltrim(line), 1, 2)


def _line_suffix(line: Column) -> Column:
    return right(rtrim(line), lit(4))


def _count_words_in_repeated_phrases(words: Column) -> Column:
    """Count words in repeated n-grams, finding candidates by sorted hash and verifying by text."""

    def get_ngram(position: Column) -> list[Column]:
        return [words[position + offset] for offset in range(_PHRASE_WORDS)]

    def pack_hash_and_position(position: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(position)), 32).bitwiseOR(position)

    def resolve_ngram(packed: Column) -> Column:
        position = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(position)).alias("text"), position.alias("place")
        )

    packed_hashes = transform(
        sequence(lit(0), size(words) - _PHRASE_WORDS), pack_hash_and_position
    )
    candidates = _filter_repeated_items(
        packed_hashes, lambda packed: shiftright(packed, 32)
    )
    repeated = _filter_repeated_items(
        transform(candidates, resolve_ngram), lambda ngram: ngram["text"]
    )
    covered_positions = transform(
        repeated["place"], lambda start: sequence(start, start + (_PHRASE_WORDS - 1))
    )
    word_count = size(array_distinct(flatten(covered_positions)))
    return when(size(words) >= _PHRASE_WORDS, word_count).otherwise(0)


def _filter_repeated_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort primarily by that key."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(get(sorted_items, i - 1)))
            | (key(item) == key(get(sorted_items, i + 1))),
        )

    return let(sort_array(items), filter_adjacent_duplicates)
