"""Text statistics computed with native Spark SQL expressions and no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

REPEAT_NGRAM_SIZE = 3


def text_stats(text: Column) -> Column:
    """Return a struct of counts for non-null text. Words are delimited by ASCII whitespace.

    - ``n_words`` and ``word_chars``: the word count and total word length in code points.
    - ``n_short_words`` (up to three characters) and ``n_non_words`` (no letters).
    - ``n_symbols``, ``n_capitals``, ``n_digits`` and ``n_sentences``.
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (those that duplicate an earlier line).
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    words = F.array_remove(F.split(F.regexp_replace(text, r"[\t-\r]", " "), " "), "")

    def compute_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_short_words": F.size(F.filter(words, lambda word: F.length(word) <= 3)),
            "n_non_words": F.regexp_count(text, F.lit(r"(?<!\S)[^\s\p{L}]++(?!\S)")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(text, F.lit(r"\d")),
            "n_sentences": F.regexp_count(text, F.lit(r"[.!?](?!\S)")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_covered_words(_find_repeated_ngram_starts(words)),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return _evaluate_once(
        F.struct(words.alias("words"), lines.alias("lines")), compute_counts
    )


def _find_repeated_ngram_starts(words: Column) -> Column:
    """Return the start index of every n-gram that occurs more than once.

    Sorting integers is much cheaper than sorting strings, so n-grams are first sorted by hash, with
    the start index packed into the low bits. Only those with matching hashes are compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_NGRAM_SIZE)]

    index_mask = 2**31 - 1
    last_start = F.size(words) - REPEAT_NGRAM_SIZE
    starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array()
    )
    hashed = F.transform(
        starts, lambda i: F.xxhash64(*get_ngram(i)).bitwiseAND(~index_mask) + i
    )
    candidates = _filter_to_duplicate_keys(
        hashed, lambda packed: F.shiftright(packed, 31)
    )
    starts = F.transform(
        candidates, lambda packed: packed.bitwiseAND(index_mask).cast("int")
    )
    ngrams = F.transform(
        starts,
        lambda i: F.struct(
            F.concat_ws(" ", *get_ngram(i)).alias("words"), i.alias("start")
        ),
    )
    return _filter_to_duplicate_keys(ngrams, lambda entry: entry["words"])["start"]


def _filter_to_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep entries whose key occurs more than once. The key must be their primary sort key."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return key(entry).isin(
                key(F.get(sorted_entries, i - 1)), key(F.get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return _evaluate_once(F.sort_array(entries), keep_duplicates)


def _count_covered_words(starts: Column) -> Column:
    def sum_coverage(sorted_starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(
                start - F.get(sorted_starts, i - 1), F.lit(REPEAT_NGRAM_SIZE)
            )

        return F.aggregate(
            F.transform(sorted_starts, count_new_words),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    return _evaluate_once(F.sort_array(starts), sum_coverage)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return F.transform(F.array(value), func)[0]
