"""Lemmatization and stemming using lemma and suffix rule tables of any size.

Each distinct term is processed once, regardless of its frequency. Its suffixes of every length found in the rules
are joined to the rules and the longest match is kept, so the work does not grow with the number of rules.
:class:`Stemmer` does this once; :class:`SuffixCascade` repeats it for each step, with conditions on the stem.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from fitloom.functions.arrays import constant_array, indices
from fitloom.functions.numbers import ColumnOrName
from fitloom.operators.joins import lookup_join, checkpoint_and_check_size
from fitloom.operators.text.sequences import collect_in_token_order, look_up_tokens
from fitloom.persistence import Saveable
from fitloom.storage import materialize

CASCADE_SCHEMA = (
    "step int, suffix string, replacement string, condition string, follows int"
)


@dataclass(frozen=True)
class Stemmer(Saveable):
    """A single-step stemmer using ``lemmas`` (``word``, ``lemma``) and ``rules`` (``suffix``, ``replacement``).

    Null lemmas and null or empty suffixes are ignored, and a null replacement is treated as empty. Duplicate words
    or suffixes resolve to the smallest value by code point. A rule must leave at least ``min_stem`` characters.
    """

    lemmas: DataFrame
    rules: DataFrame
    min_stem: int = 3

    def base_forms(self, docs: DataFrame, tokens: ColumnOrName) -> DataFrame:
        """Return each distinct ``term`` with its ``occurrences``, ``method``, ``matched_suffix`` and ``base_form``.

        The method is ``lemma`` if the term has a lemma, otherwise ``suffix`` if a rule applies, otherwise ``none``.
        """
        lemmas = (
            self.lemmas.groupBy(F.col("word").alias("term"))
            .agg(F.min("lemma").alias("lemma"))
            .dropna()
        )
        terms = lookup_join(_count_terms(docs, tokens), lemmas, "term", "left")
        term = F.col("term")
        lemma = F.col("lemma")
        suffix = F.col("rule.suffix")
        stemmed = F.concat(
            F.left(term, F.length(term) - F.length(suffix)), "rule.replacement"
        )
        return self._with_longest_rule(terms).select(
            term,
            "occurrences",
            F.when(lemma.isNotNull(), "lemma")
            .when(suffix.isNotNull(), "suffix")
            .otherwise("none")
            .alias("method"),
            suffix.alias("matched_suffix"),
            F.coalesce(lemma, stemmed, term).alias("base_form"),
        )

    def _with_longest_rule(self, terms: DataFrame) -> DataFrame:
        replacement = F.min(F.coalesce("replacement", F.lit(""))).alias("replacement")
        rules = materialize(
            self.rules.filter(F.col("suffix") != "").groupBy("suffix").agg(replacement)
        )
        suffix_lengths = rules.agg(F.collect_set(F.length("suffix"))).first()[0]
        max_suffix_length = F.when(
            F.col("lemma").isNull(), F.length("term") - self.min_stem
        )
        return _with_longest_match(
            terms, "term", max_suffix_length, rules, suffix_lengths
        )


@dataclass(frozen=True)
class SuffixCascade(Saveable):
    """A multi-step stemmer whose ``rules`` use :data:`CASCADE_SCHEMA`. See :mod:`.porter` for English rules.

    Each ``step``, in ascending order, considers only its longest matching ``suffix``, which may be empty. The suffix
    is replaced with ``replacement`` if the regex ``condition`` is found in the stem and the last step applied equals
    ``follows``. A null ``condition`` or ``follows`` skips that check, and a null replacement is treated as empty.

    Rules with a null step or suffix are ignored, and conflicting rules for the same step and suffix raise an error.
    Terms shorter than ``min_length`` characters are left unchanged.
    """

    rules: DataFrame
    min_length: int = 3

    def base_forms(self, docs: DataFrame, tokens: ColumnOrName) -> DataFrame:
        """Return each distinct ``term`` with its ``occurrences``, ``base_form`` and the ``steps`` applied to it.

        If the rules can be broadcast, all steps reuse the single shuffle that counts the terms.
        """
        raw_rules = self.rules.select(
            "step", "suffix", "replacement", "condition", "follows"
        ).fillna("", "replacement")
        rules, is_small = checkpoint_and_check_size(
            raw_rules.dropna(subset=["step", "suffix"]).distinct()
        )
        is_ambiguous = F.count("*") > F.count_distinct("suffix")
        steps = sorted(
            rules.groupBy("step")
            .agg(F.collect_set(F.length("suffix")), is_ambiguous)
            .collect()
        )
        if ambiguous_steps := [
            step for step, _, has_conflicts in steps if has_conflicts
        ]:
            raise ValueError(
                f"The steps {ambiguous_steps} have several rules for one suffix."
            )
        initial_columns = {
            "base_form": F.col("term"),
            "steps": F.array().cast("array<int>"),
        }
        terms = _count_terms(docs, tokens).withColumns(initial_columns)
        max_suffix_length = F.when(
            F.length("term") >= self.min_length, F.length("base_form")
        )
        for step, suffix_lengths, _ in steps:
            # A salted join counts its keys first, which would recompute all earlier steps unless materialized.
            terms = terms if is_small else materialize(terms)
            step_rules = rules.filter(F.col("step") == step)
            terms = _apply_matched_rule(
                _with_longest_match(
                    terms,
                    "base_form",
                    max_suffix_length,
                    step_rules,
                    suffix_lengths,
                    is_small,
                )
            )
        return terms


def derive_suffix_rules(lemmas: DataFrame) -> DataFrame:
    """Derive suffix rules for out-of-vocabulary words from a table of ``word`` and ``lemma``.

    Removing each common prefix of a word and its lemma yields a ``suffix`` and its ``replacement``: ``tries`` and
    ``try`` map ``ries`` to ``ry`` and ``ies`` to ``y``. If a suffix has several replacements, the smallest is kept.
    """
    prefix_length = F.col("last") + 1

    def strip_prefix(column: str) -> Column:
        return F.substr(F.col(column), prefix_length + 1)

    prefixes = (
        lemmas.select("word", "lemma")
        .dropna()
        .withColumn("last", F.explode(indices(F.length("word") - 1)))
    )
    common_prefixes = prefixes.filter(
        F.left("word", prefix_length) == F.left("lemma", prefix_length)
    )
    return common_prefixes.groupBy(strip_prefix("word").alias("suffix")).agg(
        F.min(strip_prefix("lemma")).alias("replacement")
    )


def replace_terms(
    docs: DataFrame, keys: Sequence[str], tokens: ColumnOrName, base_forms: DataFrame
) -> DataFrame:
    """Return ``keys`` and each document's ``terms`` in base form, in order. Unmatched terms are left unchanged."""
    replacements = base_forms.filter(F.col("term") != F.col("base_form")).select(
        "term", "base_form"
    )
    joined_df = look_up_tokens(docs, keys, tokens, replacements, ["term"])
    return joined_df.groupBy(*keys).agg(
        collect_in_token_order(F.coalesce("base_form", "term")).alias("terms")
    )


def _count_terms(docs: DataFrame, tokens: ColumnOrName) -> DataFrame:
    return (
        docs.select(F.explode(tokens).alias("term"))
        .dropna()
        .groupBy("term")
        .agg(F.count("*").alias("occurrences"))
    )


def _with_longest_match(
    terms: DataFrame,
    word_col: str,
    max_suffix_length: Column,
    rules: DataFrame,
    suffix_lengths: Sequence[int],
    small: bool | None = None,
) -> DataFrame:
    """Add the ``rule`` with the longest suffix matching ``word_col``, up to ``max_suffix_length``; null if none does.

    ``suffix_lengths`` is always small: even 10,000 distinct lengths would require 50 million characters of suffixes.
    """
    suffix_length = F.explode_outer(
        F.filter(
            constant_array(suffix_lengths, IntegerType()),
            lambda length: length <= F.col("room"),
        )
    )
    candidates = (
        terms.withColumn("room", max_suffix_length)
        .withColumn("cut", suffix_length)
        .withColumn("suffix", F.right(word_col, "cut"))
    )
    rule_lookup = rules.select("suffix", F.struct("*").alias("rule"))
    matches = lookup_join(
        candidates, rule_lookup, "suffix", "left", small=small, spread_by="term"
    )
    return matches.groupBy(terms.columns).agg(
        F.max_by("rule", F.length("rule.suffix")).alias("rule")
    )


def _apply_matched_rule(matched_df: DataFrame) -> DataFrame:
    base_form = F.col("base_form")
    steps = F.col("steps")
    rule = F.col("rule")
    stem = F.left(base_form, F.length(base_form) - F.length(rule["suffix"]))
    prerequisite_met = rule["follows"].isNull() | (
        rule["follows"] == F.try_element_at(steps, F.lit(-1))
    )
    rule_applies = (
        rule.isNotNull()
        & prerequisite_met
        & (rule["condition"].isNull() | F.rlike(stem, rule["condition"]))
    )
    updates = {
        "base_form": F.when(
            rule_applies, F.concat(stem, rule["replacement"])
        ).otherwise(base_form),
        "steps": F.when(
            rule_applies, F.array_append(steps, rule["step"].cast("int"))
        ).otherwise(steps),
    }
    return matched_df.withColumns(updates).drop("rule")
