"""Counts that describe a text, computed within its row by built-in functions alone."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.arrays import indices, let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
SENTENCE_END_PATTERN = r"""[.!?…"”»]\s*\z"""
WINDOW_WORDS = 3
POSITION_BITS = 32


def text_statistics(text: Column) -> Column:
    """A struct of counts for a non-null text. Words are the runs of characters other than ASCII white space.

    ``n_dup_lines`` counts the lines with a word that equal an earlier line. ``n_repeat_words`` counts the words in
    windows of three that occur more than once, the first occurrence included.
    """

    def describe(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.array_size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.array_size(lines) - F.array_size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_lines": F.array_size(lines),
            "n_ended_lines": F.array_size(
                F.filter(
                    lines,
                    lambda line: F.right(line, F.lit(4)).rlike(SENTENCE_END_PATTERN),
                )
            ),
            "n_capitals": _count_matching_chars(text, r"\p{Lu}"),
            "n_digits": _count_matching_chars(text, "[0-9]"),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    return let(
        all_words, lambda words: let(worded_lines, lambda lines: describe(words, lines))
    )


def _count_matching_chars(text: Column, character_class: str) -> Column:
    return F.length(
        F.concat_ws("", F.regexp_extract_all(text, F.lit(f"{character_class}+"), 0))
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Sorting short hashes finds the few windows that may repeat; only those are compared word by word."""

    def hash_and_position(start: Column) -> Column:
        digest = F.hash(*(words[start + step] for step in range(WINDOW_WORDS)))
        return F.shiftleft(digest.cast("long"), POSITION_BITS).bitwiseOR(start)

    def spelled_out(packed: Column) -> Column:
        start = packed.bitwiseAND(2**POSITION_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", F.slice(words, start + 1, WINDOW_WORDS)).alias("window"),
            start.alias("start"),
        )

    windows = F.transform(
        indices(F.array_size(words) - (WINDOW_WORDS - 1)), hash_and_position
    )
    suspects = _filter_duplicate_keys(
        windows, lambda packed: F.shiftright(packed, POSITION_BITS)
    )
    repeated = _filter_duplicate_keys(
        F.transform(suspects, spelled_out), lambda suspect: suspect.window
    )
    covered = F.transform(
        repeated,
        lambda found: F.array(*(found.start + step for step in range(WINDOW_WORDS))),
    )
    return F.array_size(F.array_distinct(F.flatten(covered)))


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose key occurs more than once. Sorting the items must sort their keys."""

    def beside_an_equal(ordered: Column) -> Column:
        def has_twin(item: Column, at: Column) -> Column:
            return (key(item) == key(F.get(ordered, at - 1))) | (
                key(item) == key(F.get(ordered, at + 1))
            )

        return F.filter(ordered, has_twin)

    return let(F.sort_array(items), beside_an_equal)
