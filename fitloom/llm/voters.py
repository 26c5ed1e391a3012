"""Lexicon and regex labeling functions (voters), and lexicon mining from labeled documents."""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.text_arrays import dictionary_encode_words, group_ids, is_duplicate
from fitloom.llm.text_statistics import WORD_PATTERN
from fitloom.storage import store

PUNCTUATION = string.punctuation + "«»“”„‘’…¿¡"
STEM_WILDCARD = "*"
MAX_VOTERS = 63
# A lexicon flags a text if its match density reaches a threshold in any passage: the first if only one distinct word
# matches, otherwise the second. Using a sliding window keeps a long benign text from diluting a short toxic passage.
MIN_DENSITIES = (0.015, 0.003)
PASSAGE_WORDS = 1000

N_FOLDS = 5
STEM_LENGTHS = (4, 5, 6, 7, 8)
MIN_PRECISION = 0.75
# Mined terms are grouped into lexicons by evidence tier, measured as a log-likelihood ratio.
EVIDENCE_THRESHOLDS = {"weak": 5.0, "fair": 10.0, "strong": 20.0}

Lexicons = Mapping[str, Sequence[str]]


class Words(NamedTuple):
    """Lowercased texts and their words, stripped of surrounding punctuation."""

    texts: pa.StringArray
    distinct: pa.StringArray
    # Per word occurrence: its index in ``distinct``, its text index, and whether it is the first in that text.
    codes: np.ndarray
    owners: np.ndarray
    is_first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, treating nulls as empty strings."""
        lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
        tokens, codes, bounds = dictionary_encode_words(lowercased)
        trimmed = pc.utf8_trim(tokens, PUNCTUATION).dictionary_encode()
        codes = trimmed.indices.to_numpy()[codes]
        text_ids = group_ids(bounds)
        return cls(
            lowercased,
            trimmed.dictionary,
            codes,
            text_ids,
            ~is_duplicate(text_ids * len(tokens) + codes),
        )


class VoterOutputs(NamedTuple):
    """Arrays indexed by text and voter: the vote, the peak match density per passage, and the distinct match count."""

    votes: np.ndarray
    densities: np.ndarray
    varieties: np.ndarray


@dataclass(frozen=True)
class Voters:
    """A set of labeling functions: lexicon terms, each with a lexicon membership bitmask, followed by regexes."""

    names: list[str]
    terms: pa.StringArray
    memberships: np.ndarray
    stem_lengths: set[int]
    patterns: list[str]

    @classmethod
    def of(cls, lexicons: Lexicons, patterns: Mapping[str, str]) -> "Voters":
        """Build voters from lexicons and patterns. Terms must be lowercase; a trailing ``*`` matches any suffix."""
        if len(lexicons) + len(patterns) > MAX_VOTERS:
            raise ValueError(f"There can be at most {MAX_VOTERS} voters.")
        memberships = {}
        for voter, terms in enumerate(lexicons.values()):
            memberships |= {
                term: memberships.get(term, 0) | 1 << voter for term in terms
            }
        stem_lengths = {
            len(term) - 1 for term in memberships if term.endswith(STEM_WILDCARD)
        }
        terms, bitmasks = pa.array(memberships.keys(), pa.string()), np.array(
            [*memberships.values(), 0]
        )
        return cls(
            [*lexicons, *patterns],
            terms,
            bitmasks,
            stem_lengths,
            list(patterns.values()),
        )

    def definitions(self) -> tuple[Lexicons, Mapping[str, str]]:
        """Return the lexicons and patterns needed to rebuild these voters with :meth:`of`."""
        n_lexicons = len(self.names) - len(self.patterns)
        lexicon_terms = (
            self.terms.take(np.flatnonzero(self.memberships >> voter & 1))
            for voter in range(n_lexicons)
        )
        lexicons = {
            name: terms.to_pylist() for name, terms in zip(self.names, lexicon_terms)
        }
        return lexicons, dict(zip(self.names[n_lexicons:], self.patterns))

    def poll(self, words: Words) -> VoterOutputs:
        """Apply every voter to every text."""
        stems = (
            pc.utf8_slice_codeunits(words.distinct, 0, length)
            for length in self.stem_lengths
        )
        lookup_keys = [
            words.distinct,
            *(pc.binary_join_element_wise(stem, STEM_WILDCARD, "") for stem in stems),
        ]
        term_indices = (
            pc.index_in(pa.concat_arrays(lookup_keys), self.terms)
            .fill_null(-1)
            .to_numpy()
        )
        bitmasks = np.bitwise_or.reduce(
            self.memberships[term_indices].reshape(len(lookup_keys), -1)
        )[words.codes]
        matched = np.flatnonzero(bitmasks)
        n_words = np.bincount(words.owners, minlength=len(words.texts))
        n_lexicons = len(self.names) - len(self.patterns)
        max_matches, distinct_matches = np.zeros(
            (2, len(n_words), len(self.names)), np.int64
        )
        for voter in range(n_lexicons):
            positions = matched[bitmasks[matched] >> voter & 1 > 0]
            passage_ends = np.minimum(
                positions + PASSAGE_WORDS, np.cumsum(n_words)[words.owners[positions]]
            )
            np.maximum.at(
                max_matches[:, voter],
                words.owners[positions],
                np.searchsorted(positions, passage_ends) - np.arange(len(positions)),
            )
            np.add.at(
                distinct_matches[:, voter],
                words.owners[positions],
                words.is_first[positions],
            )
        for voter, pattern in enumerate(self.patterns, n_lexicons):
            max_matches[:, voter] = distinct_matches[:, voter] = (
                pc.count_substring_regex(words.texts, pattern).to_numpy()
            )
        densities = max_matches / np.clip(n_words, 1, PASSAGE_WORDS)[:, None]
        votes = densities >= np.where(distinct_matches < 2, *MIN_DENSITIES)
        votes[:, n_lexicons:] = distinct_matches[:, n_lexicons:] > 0
        return VoterOutputs(votes, densities, distinct_matches)


def assign_fold(text: Column) -> Column:
    """Assign a fold by hashing the longest word, so that duplicates and most near-duplicates share a fold."""
    longest = F.array_max(
        F.transform(_distinct_words(text), lambda word: F.struct(F.length(word), word))
    )
    return F.pmod(F.hash(longest), N_FOLDS)


def mine_lexicons(labeled_df: DataFrame, max_terms: int) -> list[Lexicons]:
    """Mine lexicons of the words and stems that predict label 1 from rows of ``text``, ``label`` and ``fold``.

    Return one set of lexicons per held-out fold, which can vote on that fold without leakage, followed by one mined
    from all folds. A term needs support in at least two folds. Finding more than ``max_terms`` raises an error.
    """
    words = labeled_df.select(
        "fold", "label", F.explode(_distinct_words(F.col("text"))).alias("word")
    )
    count_exprs = {
        f"n{label}_{fold}": F.count_if(
            (F.col("fold") == fold) & (F.col("label") == label)
        )
        for label in (0, 1)
        for fold in range(N_FOLDS)
    }
    word_counts = store(
        words.filter("word != ''")
        .groupBy("word")
        .agg(*(n.alias(name) for name, n in count_exprs.items()))
    )
    sum_exprs = [F.sum(name).alias(name) for name in count_exprs]
    total_negative, total_positive = (
        np.reshape([n or 0 for n in word_counts.agg(*sum_exprs).first()], (2, -1)).sum(
            axis=1
        )
        + 1
    )
    base_rate = float(total_positive / (total_negative + total_positive))

    stems = (
        F.when(
            F.length("word") >= n,
            F.concat(F.left("word", F.lit(n)), F.lit(STEM_WILDCARD)),
        )
        for n in STEM_LENGTHS
    )
    term_counts = (
        word_counts.withColumn("term", F.explode(F.array("word", *stems)))
        .dropna()
        .groupBy("term")
        .agg(*sum_exprs)
    )
    evidence = F.array(
        *(_log_likelihood_ratio(held_out, base_rate) for held_out in range(N_FOLDS + 1))
    )
    scored = term_counts.select("term", evidence.alias("evidence")).withColumn(
        "best", F.array_max("evidence")
    )
    mined_terms = store(
        scored.filter(F.col("best") >= min(EVIDENCE_THRESHOLDS.values()))
    ).take(max_terms + 1)
    if len(mined_terms) > max_terms:
        raise ValueError(
            f"More than {max_terms} terms mark the label; raise max_terms or lower max_documents."
        )
    mined_terms.sort(key=lambda row: (-row.best, row.term))
    return [
        _group_terms_by_evidence(
            {row.term: row.evidence[held_out] for row in mined_terms}
        )
        for held_out in range(N_FOLDS + 1)
    ]


def _distinct_words(text: Column) -> Column:
    tokens = F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)
    return F.array_distinct(
        F.transform(tokens, lambda token: F.btrim(token, F.lit(PUNCTUATION)))
    )


def _log_likelihood_ratio(held_out: int, base_rate: float) -> Column:
    """Compute the log-likelihood ratio of a term's counts under its own positive rate versus the corpus base rate."""
    folds = [fold for fold in range(N_FOLDS) if fold != held_out]
    negative, positive = (
        sum(F.col(f"n{label}_{fold}") for fold in folds) for label in (0, 1)
    )
    support = sum(F.sign(f"n1_{fold}") for fold in folds)
    total = negative + positive
    counts_and_rates = ((positive, base_rate), (negative, 1 - base_rate))
    ratio = sum(
        F.zeroifnull(n * F.log(F.try_divide(n, total * rate)))
        for n, rate in counts_and_rates
    )
    return F.when(
        (support >= 2) & (positive >= max(MIN_PRECISION, base_rate) * total), ratio
    ).otherwise(0.0)


def _group_terms_by_evidence(evidence: Mapping[str, float]) -> Lexicons:
    lexicons = {
        f"{tier}_{kind}": []
        for kind in ("words", "stems")
        for tier in EVIDENCE_THRESHOLDS
    }
    for term, score in evidence.items():
        if tiers_met := [
            tier
            for tier, threshold in EVIDENCE_THRESHOLDS.items()
            if score >= threshold
        ]:
            lexicons[
                f"{tiers_met[-1]}_{'stems' if term.endswith(STEM_WILDCARD) else 'words'}"
            ].append(term)
    return lexicons
