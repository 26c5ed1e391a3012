"""Corpus BLEU (Papineni et al., 2002) with a single reference translation and no smoothing."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.arrow import add_batch_columns, from_matrix
from fitloom.functions.arrays import empty_if_null


def corpus_bleu(
    df: DataFrame,
    hypothesis: Column,
    reference: Column,
    by: Sequence[str] = (),
    max_order: int = 4,
) -> DataFrame:
    """Compute token counts, clipped n-gram ``matches`` and ``totals`` by order, and ``bleu`` (0 to 100) per group.

    ``hypothesis`` and ``reference`` are token arrays. N-grams are matched within each row, so only sums are shuffled.
    """

    def compute_batch_stats(batch: pa.RecordBatch) -> list:
        token_arrays = batch["_proposed"], batch["_expected"]
        matches = np.column_stack(
            list(_count_clipped_matches(*token_arrays, max_order))
        )
        return [
            *(tokens.value_lengths() for tokens in token_arrays),
            from_matrix(matches),
        ]

    pairs_df = df.select(
        *by,
        empty_if_null(hypothesis).alias("_proposed"),
        empty_if_null(reference).alias("_expected"),
    )
    schema = "hyp_tokens int, ref_tokens int, matches array<bigint>"
    stats_df = (
        add_batch_columns(
            pairs_df, compute_batch_stats, schema, drop=["_proposed", "_expected"]
        )
        .groupBy(*by)
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("hyp_tokens", "ref_tokens")
            ),
            _sums([F.col("matches")[i] for i in range(max_order)]).alias("matches"),
            _sums(
                [
                    F.greatest(F.col("hyp_tokens") - i, F.lit(0))
                    for i in range(max_order)
                ]
            ).alias("totals"),
        )
    )
    log_precision = (
        sum(F.log(F.col("matches")[i] / F.col("totals")[i]) for i in range(max_order))
        / max_order
    )
    log_brevity_penalty = F.least(
        F.lit(0.0), 1 - F.col("ref_tokens") / F.col("hyp_tokens")
    )
    bleu = F.when(
        F.array_min("matches") > 0, 100 * F.exp(log_precision + log_brevity_penalty)
    ).otherwise(0.0)
    return stats_df.withColumn("bleu", bleu)


def _sums(counts: Sequence[Column]) -> Column:
    return F.array(*(F.zeroifnull(F.sum(count)) for count in counts))


def _count_clipped_matches(
    hypotheses: pa.ListArray, references: pa.ListArray, max_order: int
) -> Iterator[np.ndarray]:
    """Yield per-row clipped match counts for each order. An n-gram's id is built from its prefix id and last token."""
    sentences = pa.concat_arrays([hypotheses, references.cast(hypotheses.type)])
    n_rows = len(hypotheses)
    token_ids = sentences.flatten().dictionary_encode("encode").indices.to_numpy()
    sentence_ids = pc.list_parent_indices(sentences).to_numpy()
    ends = np.cumsum(sentences.value_lengths().to_numpy())[sentence_ids]
    starts = np.arange(len(token_ids))
    ngram_ids = sentence_ids % n_rows
    for offset in range(max_order):
        in_bounds = starts + offset < ends[starts]
        starts = starts[in_bounds]
        _, first_indices, ngram_ids = np.unique(
            ngram_ids[in_bounds] * len(token_ids) + token_ids[starts + offset],
            True,
            True,
        )
        counts = np.bincount(
            2 * ngram_ids + (sentence_ids[starts] >= n_rows),
            minlength=2 * len(first_indices),
        ).reshape(-1, 2)
        yield np.bincount(
            sentence_ids[starts[first_indices]] % n_rows, counts.min(axis=1), n_rows
        ).astype(np.int64)
