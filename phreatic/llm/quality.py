"""Heuristic quality rules, compiled from a table of thresholds into a single projection of built-in functions.

The rules follow Rae et al., "Scaling Language Models" (2021). No Python runs on executors and nothing is
shuffled. The most expensive metric sorts each text's word trigrams, so the cost is O(n log n) in the text length.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phreatic.llm.columns import text_or_empty, with_struct_fields

# The most common function words in English, French, German and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by this are have from
    de la le et les des en un du une que est pour qui dans par sur au
    der die und den von zu das mit sich für auf im ist dem nicht ein eine
    el y los se del las por con una no su para es al
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """Requires ``count``, or the ratio ``count / per`` if ``per`` is set, to be between ``least`` and ``most`` inclusive."""

    name: str
    count: str
    per: str | None = None
    least: float = float("-inf")
    most: float = float("inf")


LENGTH_RULE = QualityRule("length", "n_words", least=50)
REPETITION_RULE = QualityRule("repetition", "n_repeat_words", "n_words", most=0.5)

DEFAULT_RULES = (
    LENGTH_RULE,
    REPETITION_RULE,
    QualityRule("word_length", "word_chars", "n_words", least=3, most=10),
    QualityRule("symbols", "n_symbols", "n_words", most=0.1),
    QualityRule("words_with_letters", "n_letter_words", "n_words", least=0.8),
    QualityRule("capitals", "n_capitals", "word_chars", most=0.4),
    QualityRule("stop_words", "n_stop_words", "n_words", least=0.04),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", most=0.4),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", "n_lines", most=0.3),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the :func:`compute_text_counts` fields, the names of the ``failed_rules``, and ``kept`` (true if none failed).

    All counts are 0 for a null or empty text. A ratio with a zero denominator never fails a rule, so such a text fails
    only the length rule. Thresholds are inclusive. ``doc_id`` is not used. All rows, including duplicates, and other
    columns pass through; columns that share a name with an output column are replaced. There is no limit on text
    length, and empty input returns no rows.
    """

    def with_rule_results(counts: Column) -> Column:
        violations = [F.when(_violates_rule(rule, counts), rule.name) for rule in rules]
        failed_rules = F.array_compact(F.array(*violations).cast("array<string>"))
        return counts.withField("failed_rules", failed_rules).withField(
            "kept", F.size(failed_rules) == 0
        )

    return with_struct_fields(
        docs, _let(compute_text_counts(text_or_empty(), stop_words), with_rule_results)
    )


def compute_text_counts(
    text: Column, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """Return a struct of the counts that rules can reference. Words are split on ASCII whitespace, lines on line feeds.

    Blank lines are ignored. ``n_dup_lines`` counts lines that duplicate an earlier one, and ``n_repeat_words`` counts
    words covered by a trigram that occurs more than once in the text.
    """

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_letter_words": F.size(
                F.filter(words, lambda word: word.rlike(r"\p{L}"))
            ),
            "n_stop_words": F.size(
                F.filter(words, lambda word: F.lower(word).isin(sorted(stop_words)))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(r"\S+"), 0)
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return _let(
        all_words,
        lambda words: _let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), body)[0]


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\v\f\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _violates_rule(rule: QualityRule, counts: Column) -> Column:
    value = (
        F.try_divide(counts[rule.count], counts[rule.per])
        if rule.per
        else counts[rule.count]
    )
    return ~value.between(rule.least, rule.most)


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by a repeated trigram. Sorting the position-suffixed trigrams makes duplicates adjacent."""

    def count_covered_words(entries: Column, trigrams: Column) -> Column:
        def is_repeated(_: Column, index: Column) -> Column:
            return (trigrams[index] == F.get(trigrams, index - 1)) | (
                trigrams[index] == F.get(trigrams, index + 1)
            )

        starts = F.transform(
            F.filter(entries, is_repeated),
            lambda entry: F.substring_index(entry, " ", -1),
        )
        covered_positions = F.transform(
            starts.cast("array<int>"),
            lambda start: F.array(start, start + 1, start + 2),
        )
        return F.size(F.array_distinct(F.flatten(covered_positions)))

    def extract_trigrams(entries: Column) -> Column:
        return F.transform(entries, lambda entry: F.substring_index(entry, " ", 3))

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    unsorted_entries = F.transform(
        first_words,
        lambda word, i: F.concat_ws(" ", word, words[i + 1], words[i + 2], i),
    )
    return _let(
        F.sort_array(unsorted_entries),
        lambda entries: _let(
            extract_trigrams(entries),
            lambda trigrams: count_covered_words(entries, trigrams),
        ),
    )
