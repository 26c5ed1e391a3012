"""Exact rank correlations with tie handling, in O(n log n) and without sorting any group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.arrays import indices
from fitloom.operators.joins import lookup_join, checkpoint_and_check_size
from fitloom.operators.ordering import with_prefix_sums
from fitloom.storage import materialize


def rank_correlations(
    df: DataFrame, a: str, b: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count ``n``, ``spearman`` (average ranks for ties) and ``kendall`` (tau-b) per group.

    Rows with a null in either column are dropped. Both coefficients are null for a group in which either column is
    constant. Cost grows with the logarithm of the cardinality of ``a``, so pass the lower-cardinality column as ``a``.
    """
    group_key = F.struct(*by) if by else F.lit(0)
    cells_df = materialize(
        df.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
        .groupBy(
            group_key.alias("group"),
            F.col(a).cast("double").alias("a"),
            F.col(b).cast("double").alias("b"),
        )
        .agg(F.count("*").cast("double").alias("weight"))
    )
    ranks_df, is_small = checkpoint_and_check_size(_rank_distinct_values(cells_df))
    for axis in "ab":
        axis_ranks_df = (
            ranks_df.filter(F.col("axis") == axis)
            .drop("axis")
            .toDF("group", axis, f"{axis}_rank")
        )
        cells_df = lookup_join(cells_df, axis_ranks_df, ["group", axis], small=is_small)
    correlations_df = (
        _with_discordant_pairs(cells_df)
        .groupBy("group")
        .agg(*_correlation_aggregates())
    )
    return correlations_df.select(
        *(F.col("group")[name].alias(name) for name in by), "n", "spearman", "kendall"
    )


def _correlation_aggregates() -> list[Column]:
    """Build the aggregates for the output of :func:`_with_discordant_pairs`.

    Each contingency table cell represents ``weight`` input rows with the same pair of values.
    """
    weight = F.col("weight")
    a = F.col("a_rank")
    b = F.col("b_rank")

    def sum_rows(term: Column | int) -> Column:
        return F.sum(F.when(F.col("bit") == 0, weight * term))

    spearman = F.try_divide(
        sum_rows(a.centred * b.centred),
        F.sqrt(sum_rows(a.centred**2) * sum_rows(b.centred**2)),
    )
    # Pairs that are tied in neither column are concordant unless they were counted as discordant.
    untied_in_a = sum_rows(a.others) / 2
    untied_in_b = sum_rows(b.others) / 2
    untied_in_both = untied_in_a + untied_in_b - sum_rows(a.n - weight) / 2
    kendall = F.try_divide(
        untied_in_both - 2 * F.sum("discordant"), F.sqrt(untied_in_a * untied_in_b)
    )
    return [
        sum_rows(1).cast("long").alias("n"),
        spearman.alias("spearman"),
        kendall.alias("kendall"),
    ]


def _rank_distinct_values(cells_df: DataFrame) -> DataFrame:
    """Compute the ``dense`` rank and ``centred`` average rank of each distinct value of ``a`` and ``b``.

    ``others`` is the number of rows in the group that have a different value.
    """
    long_df = cells_df.unpivot(["group", "weight"], ["a", "b"], "axis", "value")
    counts_df = long_df.groupBy("group", "axis", "value").agg(
        F.sum("weight").alias("rows"), F.lit(1).alias("values")
    )
    cumulative_df = with_prefix_sums(
        counts_df, ["value"], ["rows", "values"], by=["group", "axis"]
    )
    n_other_rows = F.col("rows_total") - F.col("rows")
    rank = F.struct(
        (F.col("rows_before") - n_other_rows / 2).alias("centred"),
        n_other_rows.alias("others"),
        F.col("rows_total").alias("n"),
        F.col("values_before").alias("dense"),
        F.length(F.bin(F.col("values_total") - 1)).alias("bits"),
    )
    return cumulative_df.select("group", "axis", "value", rank.alias("rank"))


def _with_discordant_pairs(cells_df: DataFrame) -> DataFrame:
    """Explode each cell into one row per bit of its dense ``a`` rank and count the discordant pairs at that bit.

    Two distinct ranks have exactly one most significant differing bit. Among the cells that share all higher bits,
    ordered by ``b``, a cell with that bit clear is discordant with all preceding cells that have it set.
    """
    exploded_df = cells_df.withColumn("bit", F.explode(indices(F.col("a_rank.bits"))))
    shifted = F.call_function("shiftright", F.col("a_rank.dense"), F.col("bit"))
    branches_df = exploded_df.withColumns(
        {"branch": F.shiftright(shifted, 1), "upper": shifted % 2 * F.col("weight")}
    )
    cumulative_df = with_prefix_sums(
        branches_df, ["b", "a"], ["upper"], by=["group", "bit", "branch"]
    )
    return cumulative_df.withColumn(
        "discordant", (F.col("weight") - F.col("upper")) * F.col("upper_before")
    )
