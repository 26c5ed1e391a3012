"""Text cleaning and tokenisation. Character classes are explicit because Java's regex shorthands are ASCII only."""

import operator
import re
import string
import unicodedata
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pandas as pd
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.arrays import empty_if_null
from fitloom.functions.numbers import ColumnOrName, as_column

_WORD = r"\p{L}\p{N}_"
_SPACE = r"\p{IsWhite_Space}"
_ASCII_PUNCTUATION = r"\p{Punct}"
# Equivalent to one or more word characters. Trying ASCII letters first cuts runtime by a third on Latin text.
_WORD_RUN = rf"[a-z]++[{_WORD}]*+|[{_WORD}]++"

TOKEN_PATTERNS = {
    "whitespace": rf"[^{_SPACE}]+",
    "words": _WORD_RUN,
    "long_words": rf"[{_WORD}]{{2,}}",
    "words_and_punctuation": rf"{_WORD_RUN}|[^{_WORD}{_SPACE}]++",
    "social": (
        rf"https?://[^{_SPACE}]+|[:;=][-o']?[()dp](?![{_WORD}])"
        rf"|[@#]?[{_WORD}]++(?:['-][{_WORD}]++)*+|\.{{2,}}|[^{_SPACE}]"
    ),
    "characters": r"(?s).",
}


def tokenize(
    column: ColumnOrName, mode: str = "words_and_punctuation", lower: bool = True
) -> Column:
    """Split text into tokens. Null text yields an empty array.

    ``mode`` is a key of ``TOKEN_PATTERNS`` or ``single_space``, which splits on every space and keeps empty
    tokens. ``social`` keeps URLs, emoticons, mentions, hashtags and contractions as single tokens.
    """
    text = F.lower(column) if lower else as_column(column)
    if mode == "single_space":
        return empty_if_null(F.split(text, " "))
    return empty_if_null(F.regexp_extract_all(text, F.lit(TOKEN_PATTERNS[mode]), 0))


def clean_text(
    column: ColumnOrName, mode: str, alphabet: str = string.ascii_lowercase
) -> Column:
    """Lowercase text and clean it according to ``mode``.

    ``letters`` keeps characters in ``alphabet``, spaces and underscores. ``drop_punctuation`` removes ASCII
    punctuation and ``space_punctuation`` replaces it with spaces. ``alphabet_words`` also removes it, then joins
    the words made up entirely of ``alphabet`` characters with single spaces; it returns an empty string for null.
    """
    text = F.lower(column)
    escaped_alphabet = re.escape(alphabet)
    if mode == "letters":
        return F.regexp_replace(text, f"[^{escaped_alphabet} _]+", "")
    if mode == "space_punctuation":
        return F.regexp_replace(text, _ASCII_PUNCTUATION, " ")
    without_punctuation = F.regexp_replace(text, _ASCII_PUNCTUATION, "")
    if mode == "drop_punctuation":
        return without_punctuation
    if mode == "alphabet_words":
        word_pattern = rf"(?<![^{_SPACE}])[{escaped_alphabet}]++(?![^{_SPACE}])"
        return F.concat_ws(
            " ", F.regexp_extract_all(without_punctuation, F.lit(word_pattern), 0)
        )
    raise ValueError(f"Unknown cleaning mode {mode!r}.")


def remove_stop_words(
    tokens: ColumnOrName, extra: Iterable[str] = (), language: str | None = "english"
) -> Column:
    """Remove MLlib's stop words for ``language`` and any ``extra`` words, preserving order and duplicates."""
    stop_words = [
        *(StopWordsRemover.loadDefaultStopWords(language) if language else ()),
        *extra,
    ]
    return F.filter(tokens, lambda token: ~token.isin(stop_words))


def strip_suffix(
    word: ColumnOrName, suffixes: Sequence[str], min_stem: int = 3
) -> Column:
    """Remove the longest matching suffix that leaves at least ``min_stem`` characters."""
    word = as_column(word)
    stems = []
    for suffix in sorted(suffixes, key=len, reverse=True):
        stem_length = F.length(word) - len(suffix)
        stems.append(
            F.when(
                word.endswith(suffix) & (stem_length >= min_stem),
                F.left(word, stem_length),
            )
        )
    return F.coalesce(*stems, word)


def fold_accents(column: ColumnOrName) -> Column:
    """Apply NFKD normalisation and drop combining marks. Uses a pandas UDF because Spark has no built-in for it."""

    def strip_accents(text: str) -> str:
        if text.isascii():
            return text
        return "".join(
            char
            for char in unicodedata.normalize("NFKD", text)
            if not unicodedata.combining(char)
        )

    @F.pandas_udf("string")
    def strip_accents_udf(texts: pd.Series) -> pd.Series:
        return texts.map(strip_accents, na_action="ignore")

    return strip_accents_udf(column)


def char_ngrams(column: ColumnOrName, n: int) -> Column:
    """Return all overlapping character n-grams. A regex lookahead is linear, whereas ``substring`` is quadratic."""
    return empty_if_null(
        F.regexp_extract_all(column, F.lit(rf"(?s)(?=(.{{{n}}}))."), 1)
    )


def substitute_chars(column: ColumnOrName, alphabet: str, key: str | Column) -> Column:
    """Replace each character of ``alphabet`` with the one at the same position in ``key``, which may vary by row."""
    return F.call_function("translate", as_column(column), F.lit(alphabet), F.lit(key))


def parse_label_list(column: ColumnOrName) -> Column:
    """Extract the single-quoted items from a stringified list such as ``[u'crime', u'drama']``."""
    return empty_if_null(F.regexp_extract_all(column, F.lit("'([^']*)'"), 1))


def keyword_flags(
    column: ColumnOrName, keywords: Mapping[str, Sequence[str]]
) -> Column:
    """Return the sorted names of the flags with at least one keyword in the text. Matching is case-sensitive."""
    text = as_column(column)
    flags = (
        F.when(reduce(operator.or_, map(text.contains, keywords[name])), name)
        for name in sorted(keywords)
    )
    # Drop nulls with array_except because, unlike array_compact, it allows codegen for the whole expression.
    return F.array_except(F.array(*flags), F.array(F.lit(None)))


def postcode_district(column: ColumnOrName) -> Column:
    """Extract the leading letters and digits of a raw postcode: ``sw1a 2aa`` gives ``SW1``."""
    outward_code = F.substring_index(F.upper(column), " ", 1)
    return F.nullif(F.regexp_extract(outward_code, "[A-Z]+[0-9]+", 0), F.lit(""))


def first_number(column: ColumnOrName) -> Column:
    """Parse the first digit sequence as a long, for natural sorting. Return null if there is none or it overflows."""
    return F.regexp_extract(column, "[0-9]+", 0).try_cast("long")
