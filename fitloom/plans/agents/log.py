"""Input loading shared by the agent jobs."""

from pyspark.sql import Column, DataFrame, SparkSession

from fitloom.functions.numbers import ColumnOrName
from fitloom.sources.tables import load_table

# Dimensions of the state and action vectors in the walker environment.
STATE_WIDTH, ACTION_WIDTH = 19, 5


def load_distinct_steps(
    spark: SparkSession,
    data_dir: str,
    *columns: ColumnOrName,
    where: Column | None = None
) -> DataFrame:
    """Load deduplicated steps with their key and the given columns, filtering and projecting before the shuffle."""
    log = load_table(spark, data_dir, "transitions")
    return (
        (log if where is None else log.filter(where))
        .select("episode_id", "step_no", *columns)
        .distinct()
    )
