"""Character-level language models and training windows.

Exploding to one row per character would greatly inflate the corpus, so tasks process texts as NumPy arrays.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.arrow import add_batch_columns, from_matrix, map_batches
from fitloom.functions.arrays import let_many, indices
from fitloom.functions.draws import Draws
from fitloom.functions.numbers import ColumnOrName, as_column, truncating_div
from fitloom.functions.text import char_ngrams
from fitloom.operators.joins import lookup_join, checkpoint_and_check_size

# Pseudocount for n-grams that do not occur in the corpus.
UNSEEN_GRAM_COUNT = 2


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class Alphabet:
    """A character vocabulary that maps distinct characters to 0-based ids in code point order."""

    def __init__(self, characters: str):
        self.points = np.flatnonzero(np.bincount(to_code_points(characters))).astype(
            np.uint32
        )
        self.characters = self.decode(np.arange(len(self.points)))
        self._numbers = np.full(int(self.points.max(initial=0)) + 2, -1, np.int32)
        self._numbers[self.points] = np.arange(len(self))

    def __len__(self) -> int:
        return len(self.characters)

    @classmethod
    def fit(cls, docs: DataFrame, text: ColumnOrName) -> "Alphabet":
        """Build the alphabet of a corpus. The collected result is bounded by the number of Unicode code points."""

        def get_distinct_code_points(batch: pa.RecordBatch) -> list[np.ndarray]:
            return [Alphabet("".join(batch[0].drop_null().to_pylist())).points]

        rows = (
            map_batches(docs.select(text), get_distinct_code_points, "point bigint")
            .distinct()
            .collect()
        )
        return cls("".join(chr(row.point) for row in rows))

    def encode(self, text: str) -> np.ndarray:
        """Convert a string to character ids. Raises ``ValueError`` if a character is not in the alphabet."""
        char_ids = self._numbers.take(to_code_points(text), mode="clip")
        if char_ids.min(initial=0) < 0:
            raise ValueError(
                f"{text[char_ids.argmin()]!r} is not in the alphabet; clean the text first."
            )
        return char_ids

    def decode(self, char_ids: np.ndarray) -> str:
        """Convert character ids back to a string; the inverse of :meth:`encode`."""
        return self.points[char_ids].tobytes().decode("utf-32-le")

    def gram_codes(self, char_ids: np.ndarray, n: int) -> np.ndarray:
        """Encode each overlapping n-gram as an integer, preserving lexicographic order."""
        if len(self) ** n >= 2**63:
            raise ValueError(
                f"{len(self)} characters are too many for grams of length {n}; clean the text first."
            )
        codes = np.zeros(
            max(len(char_ids) - n + 1, 0),
            np.int32 if len(self) ** n < 2**31 else np.int64,
        )
        for start in range(n):
            codes *= len(self)
            codes += char_ids[start : start + len(codes)]
        return codes

    def gram_numbers(self, codes: np.ndarray, n: int) -> np.ndarray:
        """Decode each n-gram code into a row of ``n`` character ids; the inverse of :meth:`gram_codes`."""
        return np.column_stack(np.unravel_index(codes, (len(self),) * n))


def char_ngram_counts(
    docs: DataFrame, text: ColumnOrName, orders: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``occurrences`` of each overlapping ``gram`` for each order ``n``. N-grams never span documents."""

    def count_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        groups = pa.table(batch).group_by(["group", *by]).aggregate([("text", "list")])
        counts = [_count_ngrams(texts.as_py(), orders) for texts in groups["text_list"]]
        group_indices = np.repeat(
            np.arange(len(counts)), [len(table) for table in counts]
        )
        columns = [
            *groups.select(by).take(group_indices).columns,
            *pa.concat_tables(counts).columns,
        ]
        return [column.combine_chunks() for column in columns]

    texts_df = docs.select(
        *by, F.lit(0).alias("group"), F.coalesce(text, F.lit("")).alias("text")
    )
    key_schema = "".join(f"{name} {dtype}, " for name, dtype in docs.select(*by).dtypes)
    partial_counts = map_batches(
        texts_df, count_batch, f"{key_schema}n int, gram string, occurrences bigint"
    )
    return partial_counts.groupBy(*by, "n", "gram").agg(
        F.sum("occurrences").alias("occurrences")
    )


def ngram_score(
    docs: DataFrame, key: str, text: ColumnOrName, counts: DataFrame, n: int = 2
) -> DataFrame:
    """Compute ``n_grams``, ``n_unseen`` and ``score``, the unnormalized sum of log corpus counts, for each document.

    If the counts are small enough, they are collected and sent to every task. Otherwise the documents are exploded
    into n-grams and joined to the counts.
    """
    log_counts, is_small = checkpoint_and_check_size(
        counts.filter(F.col("n") == n).select(
            "gram", F.log("occurrences").alias("log_count")
        )
    )
    texts_df = docs.select(key, F.coalesce(text, F.lit("")).alias("text"))
    if is_small:
        totals_df = _sum_known_ngram_scores(texts_df, log_counts.toArrow(), n)
    else:
        ngrams_df = texts_df.select(
            key, F.explode_outer(char_ngrams("text", n)).alias("gram")
        )
        aggs = (F.count("gram"), F.count("log_count"), F.zeroifnull(F.sum("log_count")))
        totals_df = (
            lookup_join(ngrams_df, log_counts, "gram", "left", small=False)
            .groupBy(key)
            .agg(*aggs)
        )
    n_unseen = F.col("n_grams") - F.col("n_known")
    score = F.col("known_score") + n_unseen * math.log(UNSEEN_GRAM_COUNT)
    renamed_df = totals_df.toDF(key, "n_grams", "n_known", "known_score")
    return renamed_df.select(
        key, "n_grams", n_unseen.alias("n_unseen"), score.alias("score")
    )


def next_character_windows(
    docs: DataFrame,
    key: str,
    text: ColumnOrName,
    alphabet: Alphabet,
    length: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Sample windows of character ids, each paired with a target window shifted by one character.

    Each document yields as many windows as would fit without overlap. Start offsets are sampled independently, so
    the windows may overlap.
    """
    draws = Draws(seed, key)

    def sample_starts(row: Column) -> Column:
        window_indices = indices(truncating_div(row["size"] - 1, length))
        return F.transform(
            window_indices,
            lambda i: draws.per(i).below("start", row["size"] - length).cast("int"),
        )

    def extract_windows(batch: pa.RecordBatch) -> list:
        texts = batch["text"].to_pylist()
        doc_indices = pc.list_parent_indices(batch["starts"]).to_numpy()
        starts = batch["starts"].flatten().to_numpy()
        text_offsets = np.cumsum([0, *map(len, texts)])
        char_ids = np.pad(alphabet.encode("".join(texts)), (0, length + 1))
        windows = sliding_window_view(char_ids, length + 1)[
            text_offsets[doc_indices] + starts
        ]
        window_no = np.arange(len(doc_indices)) - np.searchsorted(
            doc_indices, doc_indices
        )
        return [
            batch[key].take(doc_indices),
            window_no,
            starts,
            from_matrix(windows[:, :-1]),
            from_matrix(windows[:, 1:]),
        ]

    texts_df = docs.select(key, F.coalesce(as_column(text), F.lit("")).alias("text"))
    starts_df = texts_df.withColumn(
        "starts", let_many(sample_starts, size=F.length("text"))
    )
    window_schema = (
        "window_no int, start_at int, input_ids array<int>, target_ids array<int>"
    )
    return map_batches(
        starts_df, extract_windows, f"{key} {dict(docs.dtypes)[key]}, {window_schema}"
    )


def _encode_ngrams(
    texts: list[str], alphabet: Alphabet, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the n-gram codes and the index of the document that each belongs to."""
    char_ids = alphabet.encode("".join(texts))
    doc_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), list(map(len, texts))
    )
    for n in orders:
        codes = alphabet.gram_codes(char_ids, n)
        end_doc_indices = doc_indices[n - 1 :]
        in_same_doc = doc_indices[: len(codes)] == end_doc_indices
        yield codes[in_same_doc], end_doc_indices[in_same_doc]


def _count_ngrams(texts: list[str], orders: Sequence[int]) -> pa.Table:
    alphabet = Alphabet("".join([" ", *texts]))
    tables = []
    for n, (codes, _) in zip(orders, _encode_ngrams(texts, alphabet, orders)):
        distinct_codes, occurrences = pc.value_counts(codes).flatten()
        joined_ngrams = alphabet.decode(
            alphabet.gram_numbers(distinct_codes.to_numpy(), n)
        )
        ngrams = pa.array(
            [
                joined_ngrams[start : start + n]
                for start in range(0, len(joined_ngrams), n)
            ],
            pa.string(),
        )
        tables.append(
            pa.table(
                {
                    "n": np.full(len(ngrams), n, np.int32),
                    "gram": ngrams,
                    "occurrences": occurrences,
                }
            )
        )
    return pa.concat_tables(tables)


def _sum_known_ngram_scores(
    texts_df: DataFrame, known_ngrams: pa.Table, n: int
) -> DataFrame:
    joined_ngrams = "".join(known_ngrams["gram"].to_pylist())
    log_counts = np.append(known_ngrams["log_count"].to_numpy(), 0.0)

    def score_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        texts = batch["text"].to_pylist()
        alphabet = Alphabet("".join([joined_ngrams, *texts]))
        ((codes, doc_indices),) = _encode_ngrams(texts, alphabet, [n])
        known_codes = alphabet.gram_codes(alphabet.encode(joined_ngrams), n)[::n]
        match_indices = (
            pc.index_in(codes, pa.array(known_codes)).fill_null(-1).to_numpy()
        )
        bincount = partial(np.bincount, minlength=len(texts))
        return [
            bincount(doc_indices),
            bincount(doc_indices[match_indices >= 0]),
            bincount(doc_indices, log_counts[match_indices]),
        ]

    return add_batch_columns(
        texts_df,
        score_batch,
        "n_grams bigint, n_known bigint, known_score double",
        drop=["text"],
    )
