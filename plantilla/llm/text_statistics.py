"""Per-document text statistics, computed within each row in pure Spark SQL to avoid shuffling words."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from plantilla.llm.corpus import WHITE_SPACE, split_on_whitespace

_WINDOW = 3
_POSITION_BITS = 32


def text_statistics(text: Column) -> Column:
    """Return a struct of statistics for a non-null text column.

    - ``n_words`` and ``word_chars``: the number of words, split on ASCII whitespace, and their total code points.
    - ``n_symbols`` and ``n_capitals``: the number of ``#*$%&|<>`` characters and of uppercase letters.
    - ``n_lines`` and ``n_dup_lines``: the number of non-blank lines, and how many duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by repeated word trigrams, including the first occurrence.
    """

    def build_stats(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *(metric.cast("long").alias(name) for name, metric in metrics.items())
        )

    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
    )
    return _evaluate_once(
        split_on_whitespace(text),
        lambda words: _evaluate_once(
            non_blank_lines, lambda lines: build_stats(words, lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting integers is fast, so n-grams are sorted by hash first. Only those that share a hash are sorted as strings.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(_WINDOW)]

    def unpack_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("window"), start.alias("start")
        )

    start_words = F.slice(words, 1, greatest(size(words) - (_WINDOW - 1), lit(0)))
    hashed = transform(
        start_words,
        lambda _, start: shiftleft(xxhash64(*ngram_at(start)), _POSITION_BITS) + start,
    )
    candidates = _filter_duplicate_keys(
        hashed, lambda entry: shiftright(entry, _POSITION_BITS)
    )
    repeated = _filter_duplicate_keys(
        transform(candidates, unpack_ngram), lambda entry: entry["window"]
    )
    positions = transform(
        repeated,
        lambda entry: array(*(entry["start"] + offset for offset in range(_WINDOW))),
    )
    return size(array_distinct(flatten(positions)))


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Sort the array and keep the entries that share a key with an adjacent entry."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def has_same_key(entry: Column, i: Column) -> Column:
            return key(entry) == key(get(sorted_entries, i))

        return F.filter(
            sorted_entries,
            lambda entry, i: has_same_key(entry, i - 1) | has_same_key(entry, i + 1),
        )

    return _evaluate_once(sort_array(entries), keep_duplicates)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inlined in a lambda, it would be re-evaluated per element."""
    return transform(array(value), func)[0]
