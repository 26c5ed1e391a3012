"""Dense document embeddings, learned from the words that are overrepresented in each document relative to the corpus.

Paragraph vectors are trained to predict their document's words, which implicitly factorises the document-word pointwise
mutual information (PMI) matrix, just as skip-gram does for neighbouring words (Levy and Goldberg, 2014). This module
factorises that matrix explicitly and stores only the word factors. A document vector is a weighted sum of those, so an
unseen document needs no further training and gets the same vector as an identical training document.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.models.column_blocks import ColumnBlocks
from fitloom.models.word_vectors import SHARED_POWER
from fitloom.operators.joins import lookup_join, with_group_aggregates
from fitloom.operators.text.vocabulary import term_counts
from fitloom.persistence import Saveable
from fitloom.storage import store


@dataclass(frozen=True)
class DocumentVectors(Saveable):
    """Document embedding model. ``words`` holds each ``token``, its corpus frequency (``share``) and its ``vector``.

    Documents are arrays in the ``tokens`` column, identified by a unique ``key``. Null tokens are skipped.
    """

    words: DataFrame
    key: str
    tokens: str
    size: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        key: str,
        tokens: str = "tokens",
        size: int = 100,
        min_count: int = 1,
        rounds: int = 4,
        seed: int = 0,
    ) -> "DocumentVectors":
        """Fit on all documents and all tokens seen at least ``min_count`` times, collecting neither to the driver."""
        counts = store(_count_terms(docs, key, tokens))
        occurrences = F.col("occurrences")
        totals = counts.groupBy("token").agg(F.sum("term_count").alias("occurrences"))
        vocabulary = with_group_aggregates(
            totals, everything=F.sum(occurrences)
        ).filter(occurrences >= min_count)
        token_freqs = vocabulary.select(
            "token", (occurrences / F.col("everything")).alias("share")
        )
        # Lower the exponent by 1, since summing over a document's words multiplies by the singular values again.
        vectors = ColumnBlocks.of(
            _compute_weighted_ppmi(counts, token_freqs), size
        ).row_vectors(rounds, SHARED_POWER - 1, seed)
        return cls(
            store(token_freqs.join(vectors.withColumnRenamed("key", "token"), "token")),
            key,
            tokens,
            size,
        )

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add a ``doc_vector`` column. It is all zeros if the key is null or no known token has positive PMI."""
        ppmi = _compute_weighted_ppmi(
            _count_terms(docs, self.key, self.tokens), self.words.drop("vector")
        )
        vectors = ColumnBlocks.of(ppmi, self.size).column_vectors(
            self.words.withColumnRenamed("token", "key")
        )
        joined = docs.drop("doc_vector").join(
            vectors.toDF(self.key, "doc_vector"), self.key, "left"
        )
        return joined.withColumn(
            "doc_vector",
            F.coalesce("doc_vector", F.array_repeat(F.lit(0.0), self.size)),
        )


def _count_terms(docs: DataFrame, key: str, tokens: str) -> DataFrame:
    valid_docs = docs.select(
        F.col(key).alias("column"), F.array_compact(tokens).alias("tokens")
    ).dropna()
    return term_counts(
        valid_docs.withColumn("length", F.array_size("tokens")),
        ["column", "length"],
        "tokens",
    )


def _compute_weighted_ppmi(counts: DataFrame, token_freqs: DataFrame) -> DataFrame:
    """Compute positive PMI times ``ln(1 + count)``, normalised by length so that long documents do not dominate."""
    pmi = F.log(F.col("term_count") / F.col("length") / F.col("share"))
    weighted_pmi = pmi * F.log1p("term_count") / F.sqrt("length")
    positive_terms = lookup_join(
        counts, token_freqs, "token", spread_by="column"
    ).filter(pmi > 0)
    return positive_terms.select(
        F.col("token").alias("row"), "column", weighted_pmi.alias("value")
    )
