"""Search-tree statistics from logs of two-player games with alternating turns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.numbers import is_finite
from fitloom.operators.joins import lookup_join
from fitloom.operators.relational import is_best


def compute_uct_scores(log: DataFrame, exploration: float = 1.0) -> DataFrame:
    """Compute visits, mean reward and upper confidence bound (UCT) for each move from ``parent`` to ``child``.

    Only finished games are included. The player who moved last gets the final reward r and the opponent gets 1 - r.
    All moves that reach a position share its statistics. ``is_best`` flags the move to play and ``is_next`` the
    move to explore.
    """
    last_step = F.max(F.struct("step_no", "done", "reward")).alias("last")
    terminal_steps = (
        log.groupBy("episode_id")
        .agg(last_step)
        .filter(F.col("last.done") & is_finite("last.reward"))
    )
    is_last_mover = (F.col("last.step_no") - F.col("step_no")) % 2 == 0
    player_reward = F.when(is_last_mover, F.col("last.reward")).otherwise(
        1 - F.col("last.reward")
    )
    moves = (
        lookup_join(
            log.dropna(subset=["parent", "child"]), terminal_steps, "episode_id"
        )
        .groupBy("parent", "child")
        .agg(F.count("*").alias("taken"), F.sum(player_reward).alias("earned"))
    )
    # These window partitions have one row per distinct move, so their size is bounded by the rules of the game.
    child_window = Window.partitionBy("child")
    parent_window = Window.partitionBy("parent")
    move_stats = moves.select(
        "parent",
        "child",
        F.sum("taken").over(child_window).alias("visits"),
        F.sum("taken").over(parent_window).alias("parent_visits"),
        (F.sum("earned").over(child_window) / F.sum("taken").over(child_window)).alias(
            "mean_reward"
        ),
    )
    exploration_bonus = exploration * F.sqrt(F.log("parent_visits") / F.col("visits"))
    return (
        move_stats.withColumn("explore_score", F.col("mean_reward") + exploration_bonus)
        .withColumn("is_best", is_best("mean_reward", ["parent"], "child"))
        .withColumn("is_next", is_best("explore_score", ["parent"], "child"))
    )
