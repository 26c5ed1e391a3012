"""The English stemmer from "An algorithm for suffix stripping" (Porter, 1980), as ``SuffixCascade`` rules.

Input must be lowercase. Every non-vowel character counts as a consonant, as does y unless it follows a consonant.
"""

from pyspark.sql import DataFrame, SparkSession

from fitloom.arrow import create_local_df
from fitloom.operators.text.stemming import CASCADE_SCHEMA

_CONSONANTS = "[^aeiou][^aeiouy]*+"
_VOWELS = "[aeiouy][aeiou]*+"
_HAS_VOWEL = f"^(?:{_CONSONANTS})?+{_VOWELS}"
# A stem's measure is the number of vowel-consonant sequences it contains.
_MEASURE_OVER_0 = _HAS_VOWEL + _CONSONANTS
_MEASURE_OVER_1 = _MEASURE_OVER_0 + _VOWELS + _CONSONANTS
_SHORT_SYLLABLE = rf"^{_CONSONANTS}[aeiouy][^aeiouwxy]\z"

# Rules in the paper's order, as (step, required previous step, condition, space-separated suffix>replacement pairs).
_RULES = [
    (1, None, None, "sses>ss ies>i ss>ss s>"),
    (2, None, _MEASURE_OVER_0, "eed>ee"),
    (2, None, _HAS_VOWEL, "ed> ing>"),
    (3, 2, None, "at>ate bl>ble iz>ize"),
    (
        3,
        2,
        None,
        " ".join(f"{letter}{letter}>{letter}" for letter in "bcdfghjkmnpqrtvwx"),
    ),
    (3, 2, _SHORT_SYLLABLE, ">e"),
    (4, None, _HAS_VOWEL, "y>i"),
    (
        5,
        None,
        _MEASURE_OVER_0,
        "ational>ate tional>tion enci>ence anci>ance izer>ize abli>able alli>al entli>ent",
    ),
    (
        5,
        None,
        _MEASURE_OVER_0,
        "eli>e ousli>ous ization>ize ation>ate ator>ate alism>al iveness>ive fulness>ful",
    ),
    (5, None, _MEASURE_OVER_0, "ousness>ous aliti>al iviti>ive biliti>ble"),
    (6, None, _MEASURE_OVER_0, "icate>ic ative> alize>al iciti>ic ical>ic ful> ness>"),
    (
        7,
        None,
        _MEASURE_OVER_1,
        "al> ance> ence> er> ic> able> ible> ant> ement> ment> ent>",
    ),
    (7, None, f"{_MEASURE_OVER_1}(?s:.*+)(?<=[st])", "ion>"),
    (7, None, _MEASURE_OVER_1, "ou> ism> ate> iti> ous> ive> ize>"),
    (8, None, f"(?!{_SHORT_SYLLABLE}){_MEASURE_OVER_0}", "e>"),
    (9, None, f"{_MEASURE_OVER_1}(?s:.*+)(?<=l)", "l>"),
]


def porter_rules(spark: SparkSession) -> DataFrame:
    """Return the Porter rules as a DataFrame, which callers can extend with their own rules."""
    rows = (
        (step, *rule.split(">"), condition, follows)
        for step, follows, condition, rules in _RULES
        for rule in rules.split()
    )
    return create_local_df(spark, rows, CASCADE_SCHEMA)
