"""Word-by-word translation using aligned embedding spaces."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.numbers import ColumnOrName
from fitloom.models.networks import DenseNetwork
from fitloom.operators.joins import lookup_join
from fitloom.operators.text.sequences import collect_in_token_order, look_up_tokens
from fitloom.operators.vectors.neighbours import cosine_top_k


def nearest_translations(
    source: DataFrame, target: DataFrame, mapping: DenseNetwork, k: int = 1
) -> DataFrame:
    """Find the ``k`` nearest target words for each mapped source word. Both inputs need ``id`` and ``vector``."""
    return cosine_top_k(
        source.select("id", mapping.apply("vector").alias("vector")), target, k
    )


def precision_at_k(pairs: DataFrame, neighbours: DataFrame, ks: list[int]) -> DataFrame:
    """For each ``k``, compute the count and rate of ground-truth (``id``, ``neighbour``) pairs ranked in the top ``k``."""
    ranked_pairs = pairs.select("id", "neighbour").join(
        neighbours, ["id", "neighbour"], "left"
    )
    counts = (
        F.struct(
            F.lit(k).alias("k"),
            F.count("*").alias("n_pairs"),
            F.count_if(F.col("place") <= k).alias("hits"),
        )
        for k in ks
    )
    hits_by_k = ranked_pairs.agg(F.array(*counts).alias("counts")).select(
        F.inline("counts")
    )
    return hits_by_k.withColumn("hit_rate", F.try_divide("hits", "n_pairs"))


def translate_words(
    texts: DataFrame,
    key: str,
    tokens: ColumnOrName,
    dictionary: DataFrame,
    successors: DataFrame,
) -> DataFrame:
    """Return each text's ``translation`` and ``n_unknown``, using a dictionary of ``token`` and ``translated``.

    An unknown token falls back to the most frequent successor of the last known translation, or is left unchanged
    if there is none.
    """
    running_window = (
        Window.partitionBy(key)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    translated_tokens = look_up_tokens(texts, [key], tokens, dictionary)
    with_context = translated_tokens.withColumn(
        "context", F.last("translated", ignorenulls=True).over(running_window)
    )
    fallbacks = successors.select(F.col("token").alias("context"), "next_token")
    return (
        lookup_join(with_context, fallbacks, "context", "left")
        .groupBy(key)
        .agg(
            F.array_join(
                collect_in_token_order(F.coalesce("translated", "next_token", "token")),
                " ",
            ).alias("translation"),
            (F.count("token") - F.count("translated")).cast("int").alias("n_unknown"),
        )
    )
