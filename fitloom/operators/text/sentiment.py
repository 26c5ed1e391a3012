"""Lexicon-based sentiment analysis."""

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.numbers import safe_divide
from fitloom.functions.text import tokenize
from fitloom.operators.joins import enrich
from fitloom.persistence import Saveable

# The total valence s is normalized to the range -1..1 as s / sqrt(s * s + COMPOUND_DAMPING).
COMPOUND_DAMPING = 15


class LexiconSentiment(Transformer, Saveable):
    """A pipeline stage that scores the combined texts of each group using a lexicon of ``word`` and ``valence``.

    Returns the word count, the fractions of positive, negative and neutral words, and a compound score. Counts are
    aggregated across tasks, so the texts are never concatenated. Negation is not handled.
    """

    def __init__(self, word_list: DataFrame, text: str, by: Sequence[str]):
        super().__init__()
        self._valences = word_list.select("word", "valence").filter(
            F.col("valence") != 0
        )
        self._text = text
        self._by = list(by)

    def arguments(self) -> dict:
        """Return the constructor arguments to save with the stage, including the lexicon."""
        return {"word_list": self._valences, "text": self._text, "by": self._by}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        words_df = dataset.select(
            *self._by, F.explode_outer(tokenize(self._text, "words")).alias("word")
        )
        valence = F.col("valence")
        total_valence = F.sum("valence")

        def word_fraction(condition: Column) -> Column:
            return safe_divide(
                F.count(F.when(condition, F.col("word"))), F.count("word"), 0.0
            )

        return (
            enrich(words_df, self._valences, "word", {"valence": 0.0})
            .groupBy(*self._by)
            .agg(
                F.count("word").alias("n_words"),
                word_fraction(valence > 0).alias("positive"),
                word_fraction(valence < 0).alias("negative"),
                word_fraction(valence == 0).alias("neutral"),
                (
                    total_valence
                    / F.sqrt(total_valence * total_valence + COMPOUND_DAMPING)
                ).alias("compound"),
            )
        )
