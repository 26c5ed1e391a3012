"""Break substitution ciphers across a corpus of ciphertexts.

The language model is aggregated in Spark and has at most one entry per symbol pair. Each ciphertext has its own
key, so the texts are solved independently within their partitions.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.arrow import add_batch_columns
from fitloom.functions.draws import Draws
from fitloom.functions.numbers import ColumnOrName
from fitloom.operators.text.characters import (
    UNSEEN_GRAM_COUNT,
    Alphabet,
    char_ngram_counts,
    to_code_points,
)

MIN_GAIN = 1e-4
# Chunk size for the key search, small enough for the bigram matrices to fit in the CPU cache.
TEXTS_PER_SEARCH = 64


@dataclass(frozen=True)
class GramModel:
    """Corpus unigram and bigram counts, indexed by n-gram code."""

    alphabet: Alphabet
    counts: dict[int, np.ndarray]

    @classmethod
    def fit(cls, corpus: DataFrame, text: ColumnOrName, symbols: str) -> "GramModel":
        """Count unigrams and bigrams in a corpus that contains only characters from ``symbols``."""
        alphabet = Alphabet(symbols)
        counts = {n: np.zeros(len(alphabet) ** n, np.int64) for n in (1, 2)}
        limit = sum(map(len, counts.values())) + 1
        for n, ngram, occurrences in char_ngram_counts(corpus, text, list(counts)).take(
            limit
        ):
            counts[n][alphabet.gram_codes(alphabet.encode(ngram), n)] = occurrences
        return cls(alphabet, counts)

    def log_bigrams(self) -> np.ndarray:
        """Return the log bigram counts as a square matrix, using a pseudocount for unseen bigrams."""
        return np.log(
            np.where(self.counts[2] > 0, self.counts[2], UNSEEN_GRAM_COUNT)
        ).reshape(len(self.alphabet), -1)


def random_key(symbols: str, draws: Draws) -> Column:
    """Generate a random permutation of ``symbols`` per row, for use with ``substitute_chars``."""
    sort_entries = (
        F.struct(
            draws.bits(f"key/{symbol}").alias("lot"), F.lit(symbol).alias("symbol")
        )
        for symbol in symbols
    )
    return F.array_join(F.sort_array(F.array(*sort_entries))["symbol"], "")


def char_accuracy(reference: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return the fraction of ``reference`` positions that ``prediction`` matches, or null if ``reference`` is empty."""

    def compute_accuracy(expected: str | None, actual: str | None) -> float | None:
        if not expected or actual is None:
            return None
        min_length = min(len(expected), len(actual))
        return np.count_nonzero(
            to_code_points(expected[:min_length]) == to_code_points(actual[:min_length])
        ) / len(expected)

    @F.arrow_udf("double")
    def accuracy_udf(expected: pa.Array, actual: pa.Array) -> pa.Array:
        return pa.array(
            map(compute_accuracy, expected.to_pylist(), actual.to_pylist()),
            pa.float64(),
        )

    return accuracy_udf(reference, prediction)


def frequency_decode(
    df: DataFrame, ciphertext_col: str, order_col: str, model: GramModel
) -> DataFrame:
    """Add a ``decoded`` column by replacing each n-gram with the corpus n-gram of the same frequency rank.

    ``order_col`` holds the n-gram order, 1 or 2. N-grams are counted with overlap and replaced without overlap.
    """
    alphabet = model.alphabet

    def decode(text: str, n: int) -> str:
        codes = alphabet.gram_codes(alphabet.encode(text), n)
        key = match_by_rank(
            np.bincount(codes, minlength=len(model.counts[n])), model.counts[n]
        )
        return alphabet.decode(alphabet.gram_numbers(key, n)[codes[::n]])

    return add_batch_columns(
        df,
        lambda batch: [
            list(
                map(
                    decode,
                    batch[ciphertext_col].to_pylist(),
                    batch[order_col].to_pylist(),
                )
            )
        ],
        "decoded string",
    )


def refine_key(df: DataFrame, ciphertext_col: str, model: GramModel) -> DataFrame:
    """Search for each ciphertext's key by hill climbing, and add ``coded_score``, ``decoded`` and ``decoded_score``.

    The search starts from the better of the identity key and the frequency-matched key, then applies the best swap
    of two symbols until none improves the bigram score. It operates on bigram counts, so its cost is independent
    of text length.
    """
    alphabet = model.alphabet
    n_symbols = len(model.alphabet)
    scores = model.log_bigrams()

    def solve_chunk(texts: list[str]) -> pa.RecordBatch:
        encoded_texts = [alphabet.encode(text) for text in texts]
        flat_counts = [
            np.bincount(alphabet.gram_codes(ids, 2), minlength=n_symbols * n_symbols)
            for ids in encoded_texts
        ]
        bigrams = np.array(flat_counts, float).reshape(-1, n_symbols, n_symbols)
        identity_keys = np.tile(np.arange(n_symbols), (len(texts), 1))
        frequency_keys = np.array(
            [
                match_by_rank(np.bincount(ids, minlength=n_symbols), model.counts[1])
                for ids in encoded_texts
            ]
        )
        baseline_scores = _score_keys(bigrams, identity_keys, scores)
        initial_keys = np.where(
            (_score_keys(bigrams, frequency_keys, scores) > baseline_scores)[:, None],
            frequency_keys,
            identity_keys,
        )
        keys = _hill_climb(bigrams, initial_keys, scores)
        decoded = [alphabet.decode(key[ids]) for key, ids in zip(keys, encoded_texts)]
        return pa.record_batch(
            {
                "before": baseline_scores,
                "decoded": decoded,
                "after": _score_keys(bigrams, keys, scores),
            }
        )

    def solve_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        chunks = (
            batch[ciphertext_col].slice(offset, TEXTS_PER_SEARCH)
            for offset in range(0, batch.num_rows, TEXTS_PER_SEARCH)
        )
        return pa.concat_batches(
            [solve_chunk(chunk.to_pylist()) for chunk in chunks]
        ).columns

    return add_batch_columns(
        df, solve_batch, "coded_score double, decoded string, decoded_score double"
    )


def match_by_rank(
    ciphertext_counts: np.ndarray, corpus_counts: np.ndarray
) -> np.ndarray:
    """Return the key that maps each ciphertext n-gram to the corpus n-gram of the same frequency rank."""
    key = np.empty(len(ciphertext_counts), np.int64)
    key[np.argsort(-ciphertext_counts, kind="stable")] = np.argsort(
        -corpus_counts, kind="stable"
    )
    return key


def _permute_scores(scores: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the score of each ciphertext bigram under each text's key."""
    return scores[keys[:, :, None], keys[:, None, :]]


def _score_keys(
    bigrams: np.ndarray, keys: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    return (bigrams * _permute_scores(scores, keys)).sum(axis=(1, 2))


def _compute_swap_deltas(matrices: np.ndarray) -> np.ndarray:
    """Compute ``M[r, s] + M[s, r] - M[r, r] - M[s, s]`` for all pairs ``(r, s)``."""
    relative = matrices - matrices.diagonal(axis1=1, axis2=2)[:, :, None]
    return relative + relative.mT


def _hill_climb(
    bigrams: np.ndarray, keys: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Optimize ``keys`` by steepest ascent. Two matrix products give all swap gains, as in quadratic assignment."""
    bigram_deltas = _compute_swap_deltas(bigrams)
    active = np.arange(len(keys))
    while len(active):
        counts = bigrams[active]
        permuted = _permute_scores(scores, keys[active])
        gains = _compute_swap_deltas(
            counts @ permuted.mT + counts.mT @ permuted
        ) + bigram_deltas[active] * _compute_swap_deltas(permuted)
        gains = gains.reshape(len(active), -1)
        improving = gains.max(axis=1) > MIN_GAIN
        i, j = np.divmod(gains.argmax(axis=1)[improving], keys.shape[1])
        active = active[improving]
        keys[active, i], keys[active, j] = keys[active, j], keys[active, i]
    return keys
