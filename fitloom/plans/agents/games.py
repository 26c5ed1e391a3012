"""Q-values for the card game and search-tree statistics for the board game."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.arrays import is_finite_vector
from fitloom.functions.numbers import is_finite
from fitloom.operators.trajectories import values
from fitloom.operators.trajectories.playouts import compute_uct_scores
from fitloom.plans.agents.log import load_distinct_steps
from fitloom.storage import materialize

BOARD_CELLS = 9
_VECTOR_COLUMNS = ("state", "action", "next_state")


def td_targets(spark: SparkSession, data_dir: str, gamma: float = 0.99) -> DataFrame:
    """Compute one-step TD targets and their MSE for the card game, using mean rewards as the Q-table."""
    steps = materialize(_load_card_steps(spark, data_dir))
    return values.td_targets(steps, values.mean_rewards(steps), gamma).drop(
        "reward", "done"
    )


def q_table_sweeps(
    spark: SparkSession,
    data_dir: str,
    learning_rate: float = 0.95,
    gamma: float = 0.1,
    sweeps: int = 10,
) -> DataFrame:
    """Fit the card game's Q-table on all runs and flag the greedy action for each state."""
    steps = _load_card_steps(spark, data_dir).withColumns(
        {name: _floor_vector(name) for name in _VECTOR_COLUMNS}
    )
    q_table = values.fit_q_table(steps, learning_rate, gamma, sweeps)
    return q_table.withColumns(
        {name: _vector_to_csv(F.col(name)) for name in values.STATE_ACTION_KEYS}
    )


def playout_visit_scores(
    spark: SparkSession, data_dir: str, exploration: float = 1.0
) -> DataFrame:
    """Compute the visit count, mean reward and UCT score of every logged board game move."""

    def encode_board(vector_col: str) -> Column:
        return F.when(
            is_finite_vector(vector_col, BOARD_CELLS),
            _vector_to_csv(_floor_vector(vector_col)),
        )

    columns = (
        encode_board("state_vec").alias("parent"),
        encode_board("next_state_vec").alias("child"),
        "reward",
        "done",
    )
    steps = materialize(
        load_distinct_steps(spark, data_dir, *columns, where=F.col("env") == "board")
    )
    return compute_uct_scores(steps, exploration)


def _load_card_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    is_valid = (F.col("env") == "cards") & is_finite("reward")
    for name in _VECTOR_COLUMNS:
        is_valid &= is_finite_vector(f"{name}_vec")
    vector_cols = (F.col(f"{name}_vec").alias(name) for name in _VECTOR_COLUMNS)
    return load_distinct_steps(
        spark, data_dir, *vector_cols, "reward", "done", where=is_valid
    )


def _floor_vector(vector_col: str) -> Column:
    return F.transform(vector_col, lambda value: F.floor(value))


def _vector_to_csv(vector: Column) -> Column:
    return F.array_join(vector.cast("array<string>"), ",")
