"""Quality filtering with threshold rules, compiled into one projection of built-in functions.

The default thresholds mostly follow Rae et al., "Scaling language models" (2021), appendix A. Each
text is split once and evaluated within its partition, with no shuffles or UDFs.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    right,
    rtrim,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from arrears.llm.columns import WORD_PATTERN, let, split_words
from arrears.llm.frames import wrap_row_struct, unwrap_row_struct
from arrears.operators.projection import alias_columns

REPEAT_WINDOW = 3
SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦]\s"
ELLIPSIS_END_PATTERN = r"(?:\.\.\.|…)\z"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by this are have
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine
    le la les de et un une du en que qui dans pour est pas au sur
    el y los del las se por con no una su para es al lo
""".split()


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a ``compute_text_metrics`` metric, or on its ratio to the ``per`` metric.

    Ratios are compared in integer arithmetic to avoid rounding, and 0/0 satisfies any bounds.
    """

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def is_broken(self, metrics: Column) -> Column:
        def compare_to(bound: float) -> Column:
            numerator, denominator = (
                Fraction(bound).limit_denominator().as_integer_ratio()
            )
            return (
                metrics[self.count] * denominator
                - (metrics[self.per] if self.per else 1) * numerator
            )

        below_min = lit(False) if self.least is None else compare_to(self.least) < 0
        return (
            below_min if self.most is None else below_min | (compare_to(self.most) > 0)
        )


BASE_RULES = (
    QualityRule("too_short", "n_words", least=50),
    QualityRule("repeated_words", "n_repeat_words", per="n_words", most=0.5),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", least=3, most=10),
    QualityRule("symbols", "n_symbols", per="n_words", most=0.1),
    QualityRule("stop_words", "n_stop_words", per="n_words", least=0.02),
    # A single paragraph with an identical header and footer has 1/3 duplicate lines and should pass.
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)


def _find_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key is not unique. Sorting the items must also sort their keys."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_item = get(sorted_items, index - 1)
            next_item = get(sorted_items, index + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), filter_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams of ``REPEAT_WINDOW`` words that occur more than once.

    N-grams are first sorted as packed integers, with a hash in the high bits and the position in
    the low bits. Only those sharing a hash are then compared as text, so the count is exact and
    takes O(n log n) time.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    start_words = F.slice(words, 1, greatest(size(words) - (REPEAT_WINDOW - 1), lit(0)))
    packed_ngrams = transform(
        start_words,
        lambda _, start: xxhash64(*get_ngram(start))
        .bitwiseAND(-(2**32))
        .bitwiseOR(start),
    )
    candidates = _find_duplicate_items(
        packed_ngrams, lambda packed: shiftright(packed, 32)
    )
    duplicates = _find_duplicate_items(
        transform(candidates, unpack_ngram), lambda ngram: ngram.text
    )
    positions = transform(
        duplicates,
        lambda ngram: array(*(ngram.start + offset for offset in range(REPEAT_WINDOW))),
    )
    return size(array_distinct(flatten(positions)))


def compute_text_metrics(
    text: Column, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """Return a struct of the metrics available to quality rules.

    Lines are split on line feeds, and blank lines are ignored. Stop words match in lowercase or
    capitalized form, but not in all caps.
    """
    text = coalesce(text, lit(""))
    stop_word_variants = sorted({*stop_words, *map(str.capitalize, stop_words)})

    def ends_with_ellipsis(line: Column) -> Column:
        return right(rtrim(line, lit(" \t\r")), lit(3)).rlike(ELLIPSIS_END_PATTERN)

    def build_metrics(parts: Column) -> Column:
        words, lines = parts[0], parts[1]
        metrics = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": size(F.filter(lines, ends_with_ellipsis)),
        }
        return struct(
            *alias_columns(
                {name: count.cast("bigint") for name, count in metrics.items()}
            )
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(array(split_words(text), non_blank_lines), build_metrics)


def broken_rules(metrics: Column, rules: Sequence[QualityRule]) -> Column:
    """Return the names of the rules that the metrics violate, in the order of ``rules``."""
    names = array(*(when(rule.is_broken(metrics), rule.name) for rule in rules))
    return array_compact(names.cast("array<string>"))


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add metrics over the full ``text``, ``broken_rules``, and ``kept`` (true if all rules pass).

    All metrics are 0 for a null or empty text. Rows, including duplicates, are evaluated
    independently, and bounds are inclusive. Existing columns with the new names are replaced.
    """
    with_metrics = wrap_row_struct(
        docs, counts=compute_text_metrics(col("text"), stop_words)
    )
    metrics = col("counts")
    violations = broken_rules(metrics, rules)
    metric_columns = {
        name: metrics[name] for name in with_metrics.schema["counts"].dataType.names
    }
    return unwrap_row_struct(
        with_metrics,
        **metric_columns,
        broken_rules=violations,
        kept=size(violations) == 0,
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` would mark as ``kept``, unchanged."""
    metrics = compute_text_metrics(col("text"), stop_words)
    return docs.where(
        let(metrics, lambda row_metrics: size(broken_rules(row_metrics, rules)) == 0)
    )
