"""Solve substitution ciphers with unknown symbols into any alphabet, using higher-order n-gram counts from a corpus.

Spark counts the n-grams, whose cardinality is bounded by the alphabet. Each text has its own key, so texts are
solved independently within their partitions.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.numbers import ColumnOrName
from fitloom.operators.text.characters import (
    UNSEEN_GRAM_COUNT,
    Alphabet,
    char_ngram_counts,
    to_code_points,
)
from fitloom.operators.text.ciphers import MIN_GAIN, match_by_rank

NGRAM_LENGTHS = range(2, 6)
MAX_POSSIBLE_NGRAMS = 2**26


@dataclass(frozen=True)
class GramScores:
    """Character n-gram model holding a corpus's symbol counts and its broadcast n-gram codes and counts."""

    alphabet: Alphabet
    n: int
    symbol_counts: np.ndarray
    grams: Broadcast

    @classmethod
    def fit(
        cls, corpus: DataFrame, text: ColumnOrName, symbols: str, n: int
    ) -> "GramScores":
        """Count the symbols and n-grams of a corpus, which must contain only characters from ``symbols``."""
        alphabet = Alphabet(symbols)
        if n not in NGRAM_LENGTHS or len(alphabet) ** n > MAX_POSSIBLE_NGRAMS:
            raise ValueError(
                f"Grams must have 2 to 5 symbols and at most {MAX_POSSIBLE_NGRAMS} possible values."
            )
        ngram_counts = char_ngram_counts(corpus, text, [1, n]).toArrow()

        def get_codes_and_counts(length: int) -> tuple[np.ndarray, np.ndarray]:
            rows = ngram_counts.filter(ngram_counts["n"].to_numpy() == length)
            symbol_ids = alphabet.encode("".join(rows["gram"].to_pylist()))
            return (
                alphabet.gram_codes(symbol_ids, length)[::length],
                rows["occurrences"].to_numpy(),
            )

        symbol_counts = np.bincount(*get_codes_and_counts(1), len(alphabet))
        return cls(
            alphabet,
            n,
            symbol_counts,
            corpus.sparkSession.sparkContext.broadcast(get_codes_and_counts(n)),
        )

    def score(self, text: ColumnOrName) -> Column:
        """Return the sum of the log corpus counts of a text's overlapping n-grams."""

        @F.arrow_udf("double")
        def score_batch(texts: pa.Array) -> pa.Array:
            table, alphabet = _ScoreTable(self), self.alphabet
            codes = (
                alphabet.gram_codes(alphabet.encode(text or ""), self.n)
                for text in texts.to_pylist()
            )
            return pa.array(
                [table[text_codes].sum() for text_codes in codes], pa.float64()
            )

        return score_batch(text)

    def decipher(self, ciphertext: ColumnOrName) -> Column:
        """Decrypt a text with a locally optimal one-to-one key: no swap of two symbols improves its score.

        The initial key matches symbols by frequency. Returns null if the text is null or has more distinct symbols
        than the alphabet.
        """

        def solve(text: str | None, table: _ScoreTable) -> str | None:
            distinct_symbols, symbols = np.unique(
                to_code_points(text or ""), return_inverse=True
            )
            if text is None or len(distinct_symbols) > len(self.alphabet):
                return None
            key = match_by_rank(
                np.bincount(symbols, minlength=len(self.alphabet)), self.symbol_counts
            )
            if len(symbols) >= self.n:
                key = _hill_climb(
                    *np.unique(
                        sliding_window_view(symbols, self.n), axis=0, return_counts=True
                    ),
                    key,
                    table,
                )
            return self.alphabet.decode(key[symbols])

        @F.arrow_udf("string")
        def solve_batch(texts: pa.Array) -> pa.Array:
            table = _ScoreTable(self)
            return pa.array(
                [solve(text, table) for text in texts.to_pylist()], pa.string()
            )

        # Mark the UDF as nondeterministic so Spark does not rerun the search for every reference to its result.
        return solve_batch.asNondeterministic()(ciphertext)


class _ScoreTable:
    def __init__(self, model: GramScores):
        codes, counts = model.grams.value
        self._scores = np.log(np.append(UNSEEN_GRAM_COUNT, counts))
        self._places = np.zeros(len(model.alphabet) ** model.n, np.int32)
        self._places[codes] = np.arange(len(codes)) + 1

    def __getitem__(self, codes: np.ndarray) -> np.ndarray:
        return self._scores[self._places[codes]]


def _hill_climb(
    ngrams: np.ndarray, counts: np.ndarray, key: np.ndarray, table: _ScoreTable
) -> np.ndarray:
    """Apply the best swap for each symbol in turn until a full pass yields no improvement."""
    # An n-gram's code is linear in the key: a symbol's coefficient is the sum of the place values where it occurs.
    coeffs = np.zeros((len(key), len(ngrams)), np.int64)
    for power, symbols in enumerate(ngrams.T[::-1]):
        coeffs[symbols, np.arange(len(ngrams))] += len(key) ** power
    symbol = n_unimproved = 0
    while n_unimproved < len(key):
        scores = (
            table[
                key @ coeffs + (key - key[symbol])[:, None] * (coeffs[symbol] - coeffs)
            ]
            @ counts
        )
        best_swap = scores.argmax()
        n_unimproved = n_unimproved + 1
        if scores[best_swap] > scores[symbol] + MIN_GAIN:
            key[[symbol, best_swap]], n_unimproved = key[[best_swap, symbol]], 0
        symbol = (symbol + 1) % len(key)
    return key
