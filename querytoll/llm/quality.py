"""Rule-based quality filtering: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from querytoll.llm.columns import let, sanitize_text, with_struct_fields


class Threshold(NamedTuple):
    """A quality rule that bounds the count column `measure`, optionally divided by the count column `per`.

    Bounds are inclusive. A ratio with a zero denominator always passes.
    """

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


# Reject texts that are too short or too repetitive to be worth further checks.
BASE_THRESHOLDS = (
    Threshold("length", "n_words", least=50),
    Threshold("repetition", "n_repeat_words", "n_words", most=0.5),
)
THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("word_length", "word_chars", "n_words", least=3, most=12),
    Threshold("symbols", "n_symbols", "n_words", most=0.1),
    Threshold("letters", "n_letterless_words", "n_words", most=0.3),
    Threshold("stop_words", "n_stop_words", "n_words", least=0.02),
    Threshold("duplicate_lines", "n_dup_lines", "n_lines", most=0.3),
    Threshold("line_length", "n_words", "n_lines", least=3),
    Threshold("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    Threshold("ellipsis_lines", "n_ellipsis_lines", "n_lines", most=0.3),
)

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as by be at this are from have
    der die das und in den von zu mit sich des auf für ist im dem nicht ein eine
    le la les de des du et un une en est que qui dans pour par sur au pas
    el la los las de del y que en un una por con no para es se su lo
    """.split())

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_LETTERLESS_WORD = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D\p{L}]++(?!\p{L})"
_BULLET_LINE = r"\A\s*+[-*•‣◦▪]\s"
_ELLIPSIS_LINE = r"(?:\.\.\.|…)[\x20\t\r]*+(?:\n|\z)"


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the counts below, `failed_rules` (rule names in `thresholds` order), and `kept` (true if no rule failed).

    Words are split on ASCII whitespace and lines on line feeds. Lines with no words are ignored.

    - `n_words`, `word_chars` (total word length), `n_stop_words` (case-insensitive) and `n_letterless_words`
    - `n_symbols`: occurrences of # * $ % & | < >
    - `n_repeat_words`: words covered by a word trigram that occurs more than once
    - `n_lines`, `n_dup_lines` (duplicates of an earlier line), `n_bullet_lines` and `n_ellipsis_lines`

    All counts are zero for null or empty text. Rows are evaluated independently, with no shuffle or Python UDF.
    """
    text = sanitize_text()
    parsed = struct(
        text.alias("text"),
        regexp_extract_all(text, lit(_WORD), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD)).alias("lines"),
    )
    # Use a single-row generator so that a downstream filter on the counts doesn't recompute them.
    counts = explode(
        transform(
            array(parsed),
            lambda doc: _text_counts(doc.text, doc.words, doc.lines, stop_words),
        )
    )
    failures = array(
        *(when(_fails_threshold(threshold), threshold.name) for threshold in thresholds)
    ).cast("array<string>")
    failed_rules = array_compact(failures)
    return with_struct_fields(docs, counts).withColumns(
        {"failed_rules": failed_rules, "kept": size(failed_rules) == 0}
    )


def _fails_threshold(threshold: Threshold) -> Column:
    value = (
        try_divide(threshold.measure, threshold.per)
        if threshold.per
        else col(threshold.measure)
    )
    return (value < lit(threshold.least)) | (value > lit(threshold.most))


def _text_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_stop_words": size(
            F.filter(words, lambda word: _is_stop_word(word, stop_words))
        ),
        "n_letterless_words": regexp_count(text, lit(_LETTERLESS_WORD)),
        "n_symbols": regexp_count(text, lit(_SYMBOL)),
        "n_repeat_words": _count_repeat_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(F.filter(lines, lambda line: line.rlike(_BULLET_LINE))),
        "n_ellipsis_lines": regexp_count(text, lit(_ELLIPSIS_LINE)),
    }
    return struct(*(count.cast("bigint").alias(name) for name, count in counts.items()))


def _is_stop_word(word: Column, stop_words: Collection[str]) -> Column:
    """Match stop words case-insensitively. Length is checked first because lowercasing non-ASCII text is slow."""
    return (length(word) <= max(map(len, stop_words), default=0)) & lower(word).isin(
        sorted(stop_words)
    )


def _count_repeat_words(words: Column) -> Column:
    """Count the word positions covered by repeated trigrams, sorting the trigrams so that duplicates are adjacent."""

    def build_trigram(position: Column) -> Column:
        trigram_words = [words[position + offset] for offset in range(3)]
        return struct(
            concat_ws(" ", *trigram_words).alias("words"), position.alias("place")
        )

    def count_covered_positions(trigrams: Column) -> Column:
        def equals_previous(index: Column) -> Column:
            return trigrams[index].words == trigrams[index - 1].words

        def get_pair_positions(index: Column) -> Column:
            return concat(
                *(
                    sequence(gram.place, gram.place + 2)
                    for gram in (trigrams[index - 1], trigrams[index])
                )
            )

        duplicate_indices = F.filter(
            sequence(lit(1), size(trigrams) - 1), equals_previous
        )
        return size(
            array_distinct(flatten(transform(duplicate_indices, get_pair_positions)))
        )

    sorted_trigrams = sort_array(
        transform(sequence(lit(0), size(words) - 3), build_trigram)
    )
    return when(
        size(words) > 3, let(sorted_trigrams, count_covered_positions)
    ).otherwise(0)
