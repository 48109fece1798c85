"""Heuristic quality rules: a table of thresholds, compiled into one projection of built-ins.

The measures follow Rae et al., "Scaling language models: methods, analysis and insights from
training Gopher" (2021). A word is a run of characters other than ASCII white space.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from casetrack.llm.frames import text_or_empty
from casetrack.llm.stop_words import STOP_WORDS

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3
_POSITION_BITS = 31


class QualityRule(NamedTuple):
    """A document fails if its measure lies outside the bounds, and passes if it has no value."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


DEFAULT_RULES = (
    QualityRule("too_short", "n_words", least=50),
    QualityRule("repetitive", "repeat_word_ratio", most=0.5),
    QualityRule("odd_word_length", "mean_word_length", least=2.5, most=12),
    QualityRule("symbols", "symbol_ratio", most=0.1),
    QualityRule("shouting", "capital_ratio", most=0.5),
    QualityRule("no_stop_words", "stop_word_ratio", least=0.02),
    QualityRule("repeated_lines", "dup_line_ratio", most=0.5),
    QualityRule("bullet_list", "bullet_line_ratio", most=0.9),
    QualityRule("cut_off_lines", "ellipsis_line_ratio", most=0.3),
)

# Each ratio's numerator and denominator.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def assess_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
) -> DataFrame:
    """Per row: `doc_id`, every count and ratio, the `failed_rules`, and whether it is `kept`.

    A null or empty text has counts of 0 and null ratios, and is too short. Texts of any length are
    measured whole, and a measure that ties with its bound passes. Stop words are those of all
    listed languages; a document whose `lang` is not listed has no count of them, and one without a
    `lang` has. Repeated rows and null ids get a row each, no rows give no rows, and other columns
    are ignored.
    """
    return documents.select(
        "doc_id", inline(_build_quality_report(documents, rules, stop_words))
    )


def filter_by_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
) -> DataFrame:
    """The documents that fail no rule, with all their columns."""
    report = inline(_build_quality_report(documents, rules, stop_words))
    assessed = documents.select(struct("*").alias("document"), report)
    return assessed.where("kept").select("document.*")


def _build_quality_report(
    documents: DataFrame,
    rules: Sequence[QualityRule],
    stop_words: Mapping[str, Sequence[str]],
) -> Column:
    """An array of the one report. Inlined, it is computed once however many fields are used."""
    listed = lit(True)
    if "lang" in documents.columns:
        listed = coalesce(col("lang").cast("string").isin(*stop_words), listed)

    def judged(counts: Column) -> Column:
        measures = {name: counts[name].cast("bigint") for name in _COUNT_FIELDS}
        measures |= {
            name: try_divide(counts[a], counts[b]) for name, (a, b) in RATIOS.items()
        }
        breaches = (
            when(_violates_rule(rule, measures[rule.measure]), rule.name)
            for rule in rules
        )
        failed = array_compact(array(*breaches).cast("array<string>"))
        fields = measures | {"failed_rules": failed, "kept": size(failed) == 0}
        return struct(*(value.alias(name) for name, value in fields.items()))

    text = text_or_empty()
    words = array_remove(split(text, WHITESPACE_PATTERN), "")
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_PATTERN}]")
    )
    counts = _let(
        words,
        lambda w: _let(lines, lambda ls: _counts(text, w, ls, stop_words, listed)),
    )
    return transform(array(counts), judged)


def _violates_rule(rule: QualityRule, value: Column) -> Column:
    return (value < lit(rule.least)) | (value > lit(rule.most))


_COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_stop_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


def _counts(
    text: Column,
    words: Column,
    lines: Column,
    stop_words: Mapping[str, Sequence[str]],
    listed: Column,
) -> Column:
    plain = {word for language in stop_words.values() for word in language}
    spellings = sorted(
        {form for word in plain for form in (word, word.capitalize(), word.upper())}
    )

    def lines_like(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    def ends_open(line: Column) -> Column:
        bare = rtrim(line, lit(" \t\r"))
        return bare.endswith("...") | bare.endswith("…")

    return struct(
        size(words).alias("n_words"),
        length(array_join(words, "")).alias("word_chars"),
        regexp_count(text, lit(SYMBOL_PATTERN)).alias("n_symbols"),
        regexp_count(text, lit(r"\p{Lu}")).alias("n_capitals"),
        when(listed, size(F.filter(words, lambda w: w.isin(spellings)))).alias(
            "n_stop_words"
        ),
        _count_repeated_words(words).alias("n_repeat_words"),
        size(lines).alias("n_lines"),
        (size(lines) - size(array_distinct(lines))).alias("n_dup_lines"),
        lines_like(rf"^{WHITESPACE_PATTERN}*[-*•‣◦]{WHITESPACE_PATTERN}").alias(
            "n_bullet_lines"
        ),
        size(F.filter(lines, ends_open)).alias("n_ellipsis_lines"),
    )


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that the text has twice or more.

    Sorting numbers is much cheaper than sorting words. So windows are first sorted by a hash, with
    their position in its low bits, and only those that share their hash are compared in full.
    """

    def window(at: Column) -> list[Column]:
        return [get(words, at + step) for step in range(WINDOW_WORDS)]

    def code(at: Column) -> Column:
        return shiftleft(xxhash64(*window(at)), _POSITION_BITS).bitwiseOR(at)

    def spelled(coded: Column) -> Column:
        at = coded.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(concat_ws(" ", *window(at)).alias("words"), at.alias("at"))

    codes = transform(sequence(lit(0), size(words) - WINDOW_WORDS), code)
    suspects = _filter_duplicate_keys(
        codes, lambda coded: shiftright(coded, _POSITION_BITS)
    )
    repeated = _filter_duplicate_keys(
        transform(suspects, spelled), lambda each: each.words
    )
    covered = transform(
        repeated, lambda each: sequence(each.at, each.at + WINDOW_WORDS - 1)
    )
    count = size(array_distinct(flatten(covered)))
    return when(size(words) > WINDOW_WORDS, count).otherwise(0)


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items that share their key with another; the key must lead their sort order."""

    def with_twin(ordered: Column) -> Column:
        def has_twin(item: Column, at: Column) -> Column:
            before = key(get(ordered, at - 1))
            after = key(get(ordered, at + 1))
            return (key(item) == before) | (key(item) == after)

        return F.filter(ordered, has_twin)

    return _let(sort_array(items), with_twin)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate a value once. Named inside a lambda, it would be evaluated for every element."""
    return transform(array(value), use)[0]
