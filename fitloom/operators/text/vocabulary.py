"""Term counts, vocabularies and next-word tables."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.arrow import limit_batch_bytes, split_batches
from fitloom.functions.arrays import let_many
from fitloom.functions.numbers import ColumnOrName, as_column
from fitloom.operators.joins import (
    long_tail_join,
    lookup_join,
    checkpoint_and_check_size,
    with_group_aggregates,
)
from fitloom.operators.ordering import with_row_index
from fitloom.operators.relational import top_k

# Up to this vocabulary size, a top-k selection is cheaper than assigning ids with a distributed sort.
TOP_K_LIMIT = 100_000


def term_counts(
    docs: DataFrame,
    keys: Sequence[str],
    tokens: ColumnOrName,
    length: str | None = None,
) -> DataFrame:
    """Return the ``term_count`` per ``keys`` and ``token``. ``length`` names an optional column for the total per key.

    Rows with a unique key are counted within their partition, so only the tokens of duplicate keys are shuffled.
    """
    if not keys:
        return _count_terms_across_rows(docs, keys, tokens, length)
    key_counts = docs.groupBy(*keys).agg(F.count("*").alias("_rows"))
    dup_keys, small = checkpoint_and_check_size(
        key_counts.filter(F.col("_rows") > 1).drop("_rows")
    )
    if dup_keys.isEmpty():
        return _count_terms_within_rows(docs, keys, tokens, length)
    unique_df, dup_df = (
        lookup_join(docs, dup_keys, keys, how, null_safe=True, small=small)
        for how in ("anti", "semi")
    )
    return _count_terms_within_rows(unique_df, keys, tokens, length).union(
        _count_terms_across_rows(dup_df, keys, tokens, length)
    )


def build_vocabulary(
    counts: DataFrame,
    by: Sequence[str] = (),
    size: int | None = None,
    min_count: int = 1,
    min_df: int = 1,
    first_id: int = 0,
    order: str = "frequency",
) -> DataFrame:
    """Build a vocabulary of ``token_id``, ``token`` and ``occurrences`` from the output of :func:`term_counts`.

    ``order`` is ``frequency`` (ties broken by code point) or ``alphabet``. A token must occur at least ``min_count``
    times and in at least ``min_df`` rows; ``size`` keeps only the first tokens in that order. Ids below ``first_id``
    are reserved for special tokens.
    """
    sort_cols = {"frequency": [F.desc("occurrences"), "token"], "alphabet": ["token"]}[
        order
    ]
    totals = (
        counts.groupBy(*by, "token")
        .agg(F.sum("term_count").alias("occurrences"), F.count("*").alias("rows"))
        .filter((F.col("occurrences") >= min_count) & (F.col("rows") >= min_df))
        .drop("rows")
    )
    if size is not None and size <= TOP_K_LIMIT and not by:
        indexed = top_k(totals, sort_cols, size).withColumn(
            "row_index", F.col("place") - 1
        )
    else:
        indexed = with_row_index(totals, sort_cols, by)
        indexed = indexed if size is None else indexed.filter(F.col("row_index") < size)
    token_id = (F.col("row_index") + first_id).cast("int")
    return indexed.select(*by, token_id.alias("token_id"), "token", "occurrences")


def with_token_ids(terms: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``token_id`` from the vocabulary, dropping rows whose ``token`` is out of vocabulary."""
    return long_tail_join(
        terms, vocabulary.select("token", "token_id"), "token", "token_id"
    )


def bag_of_words(
    docs: DataFrame, keys: Sequence[str], tokens: ColumnOrName, vocabulary: DataFrame
) -> DataFrame:
    """Compute :func:`term_counts` with token ids, dropping out-of-vocabulary tokens."""
    return with_token_ids(term_counts(docs, keys, tokens), vocabulary).select(
        *keys, "token_id", "token", "term_count"
    )


def next_word_table(
    docs: DataFrame, tokens: ColumnOrName, wrap: bool = True
) -> DataFrame:
    """Return the most frequent next token for each ``token``. With ``wrap``, a text's first token follows its last."""

    def build_bigrams(bound: Column) -> Column:
        next_tokens = F.slice(bound.tokens, 2, F.array_size(bound.tokens))
        next_tokens = (
            F.concat(next_tokens, F.slice(bound.tokens, 1, 1)) if wrap else next_tokens
        )
        return F.arrays_zip(bound.tokens, next_tokens)

    bigrams = docs.select(
        F.inline(let_many(build_bigrams, tokens=as_column(tokens)))
    ).toDF("token", "next_token")
    counts = bigrams.groupBy("token", "next_token").count()
    best = F.min(
        F.when(
            F.col("next_token").isNotNull(),
            F.struct((-F.col("count")).alias("rank"), "next_token"),
        )
    )
    return counts.groupBy("token").agg(
        best["next_token"].alias("next_token"),
        (-best["rank"]).alias("pair_count"),
        F.sum("count").alias("token_count"),
    )


def _count_terms_across_rows(
    docs: DataFrame, keys: Sequence[str], tokens: ColumnOrName, length: str | None
) -> DataFrame:
    exploded = docs.select(*keys, F.explode(tokens).alias("token"))
    counts = exploded.groupBy(*keys, "token").agg(F.count("*").alias("term_count"))
    return (
        with_group_aggregates(counts, keys, **{length: F.sum("term_count")})
        if length
        else counts
    )


def _count_terms_within_rows(
    docs: DataFrame, keys: Sequence[str], tokens: ColumnOrName, length: str | None
) -> DataFrame:
    limit_batch_bytes(docs.sparkSession)
    texts = docs.select(*keys, as_column(tokens).alias("token"))
    count_cols = dict.fromkeys(
        ["term_count", length] if length else ["term_count"], F.lit(0).cast("long")
    )
    schema = (
        texts.withColumn("token", F.get("token", 0))
        .withColumns(count_cols)
        .schema.toNullable()
    )
    column_names = schema.names

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            encoded = batch["token"].flatten().dictionary_encode("encode")
            doc_lengths = pc.list_value_length(batch["token"]).fill_null(0).to_numpy()
            n_distinct = len(encoded.dictionary)
            pair_ids = (
                np.repeat(np.arange(len(batch)) * n_distinct, doc_lengths)
                + encoded.indices.to_numpy()
            )
            pair_ids, counts = np.unique(pair_ids, return_counts=True)
            rows, codes = np.divmod(pair_ids, max(n_distinct, 1))
            columns = [
                *(key.take(rows) for key in batch.columns[:-1]),
                encoded.dictionary.take(codes),
                counts,
            ]
            yield pa.record_batch(
                [*columns, doc_lengths[rows].astype(np.int64)] if length else columns,
                column_names,
            )

    return texts.mapInArrow(count_terms, schema)
