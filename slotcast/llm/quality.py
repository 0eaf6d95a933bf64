"""Text quality rules: a table of thresholds compiled into a single column expression of built-in functions.

Null text is treated as empty, and a ratio with a zero denominator is 0. Each row is evaluated on its own full
text only, so duplicate rows get the same result, other columns are ignored, and no shuffle is needed.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.llm.corpus import sanitize_text

WINDOW_WORDS = 8
_WHITESPACE_CHARS = r"\x20\x09-\x0D"

# The most common function words in each language.
STOP_WORDS = {
    "de": "als auch auf das dem den der des die ein eine es für im in ist mit nicht sich sie und von zu",
    "en": "a an and are as at be by for from have in is it not of on or that the this to was we with you",
    "es": "al como con de del el en es la las lo los no para por que se su un una y",
    "fr": "à au avec ce dans de des du en est et il la le les ne par pas pour que qui sur un une",
}
ALL_STOP_WORDS = frozenset(" ".join(STOP_WORDS.values()).split())

# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "doubled_word_ratio": ("n_doubled_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


class Threshold(NamedTuple):
    """The inclusive range allowed for a count or ratio, applied to texts with at least ``from_words`` words."""

    signal: str
    low: float | None = None
    high: float | None = None
    from_words: int = 0


# Reject texts that are too short or too repetitive for any use case.
BASE_THRESHOLDS = (
    Threshold("n_words", low=20),
    Threshold("repeat_word_ratio", high=0.3),
)
THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("mean_word_length", low=3, high=12, from_words=1),
    Threshold("symbol_ratio", high=0.1),
    Threshold("stop_word_ratio", low=0.03, from_words=50),
    Threshold("doubled_word_ratio", high=0.3),
    Threshold("dup_line_ratio", high=0.5),
    Threshold("bullet_line_ratio", high=0.9),
    Threshold("ellipsis_line_ratio", high=0.5),
)


def assess_quality(
    text: Column,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Iterable[str] = ALL_STOP_WORDS,
) -> Column:
    """Return a struct of the text's counts, the signals that ``failed``, and ``kept`` (true if none failed).

    ``n_repeat_words`` counts words covered by any eight-word window that occurs more than once,
    ``n_doubled_words`` counts words equal to the previous word, and ``n_dup_lines`` counts lines that
    duplicate an earlier line. Blank lines are ignored.
    """

    def add_check_results(stats: Column) -> Column:
        violations = (
            F.when(_violates_threshold(stats, rule), F.lit(rule.signal))
            for rule in thresholds
        )
        failed = F.array_compact(F.array(*violations).cast("array<string>"))
        return stats.withField("failed", failed).withField("kept", F.size(failed) == 0)

    return _let(
        _let(text, lambda value: _compute_text_stats(value, sorted(stop_words))),
        add_check_results,
    )


def evaluate_documents(
    docs: DataFrame, thresholds: Sequence[Threshold] = THRESHOLDS
) -> DataFrame:
    """Return ``doc_id`` and the fields of :func:`assess_quality` for every row."""
    return docs.select(
        "doc_id", F.inline(F.array(assess_quality(sanitize_text(), thresholds)))
    )


def filter_by_quality(
    docs: DataFrame, thresholds: Sequence[Threshold] = THRESHOLDS
) -> DataFrame:
    """Return the rows of ``docs`` that meet every threshold, unchanged."""
    return docs.where(assess_quality(sanitize_text(), thresholds)["kept"])


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), body)[0]


def _violates_threshold(stats: Column, rule: Threshold) -> Column:
    if rule.signal in RATIOS:
        numerator, denominator = RATIOS[rule.signal]
        signal = stats[numerator] / F.greatest(stats[denominator], F.lit(1))
    else:
        signal = stats[rule.signal]
    return (stats["n_words"] >= rule.from_words) & (
        (signal < F.lit(rule.low)) | (signal > F.lit(rule.high))
    )


def _compute_text_stats(text: Column, stop_words: list[str]) -> Column:
    def build_stats(words: Column, lines: Column) -> Column:
        stats = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: F.lower(word).isin(stop_words))
            ),
            "n_repeat_words": _let(
                _hash_windows(words, WINDOW_WORDS), _count_repeated_words
            ),
            "n_doubled_words": F.size(
                F.filter(words, lambda word, index: word == F.get(words, index - 1))
            ),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: F.ltrim(line).substr(1, 1).isin(*"-*•‣◦"))
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in stats.items())
        )

    all_words = F.array_remove(F.split(text, f"[{_WHITESPACE_CHARS}]"), "")
    all_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    return _let(
        all_words,
        lambda words: _let(all_lines, lambda lines: build_stats(words, lines)),
    )


def _hash_windows(words: Column, width: int) -> Column:
    """Return a 64-bit hash of each sliding window of ``width`` words, built recursively from its two halves."""
    shift = width // 2

    def combine_halves(halves: Column) -> Column:
        count = F.greatest(F.size(halves) - shift, F.lit(0))
        return F.zip_with(
            F.slice(halves, 1, count),
            F.slice(halves, shift + 1, count),
            lambda a, b: F.xxhash64(a, b),
        )

    return _let(_hash_windows(words, width - shift), combine_halves) if shift else words


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated windows. Most texts have no repeats and skip the sort."""

    def get_duplicate_positions(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_window, next_window = (
                F.get(sorted_windows, index + step)["window"] for step in (-1, 1)
            )
            return (entry["window"] == prev_window) | (entry["window"] == next_window)

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["place"])

    def count_covered_words(positions: Column) -> Column:
        increments = F.transform(
            positions,
            lambda position, index: F.least(
                position - F.get(positions, index - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    indexed_windows = F.transform(
        windows,
        lambda window, position: F.struct(
            window.alias("window"), position.alias("place")
        ),
    )
    has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_duplicates,
        _let(
            _let(F.sort_array(indexed_windows), get_duplicate_positions),
            count_covered_words,
        ),
    ).otherwise(0)
