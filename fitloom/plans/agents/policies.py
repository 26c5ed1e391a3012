"""Policy jobs for the walker environment: training targets, imitation learning and scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.arrays import is_finite_vector
from fitloom.models.least_squares import fit_linear_head
from fitloom.models.networks import DenseNetwork
from fitloom.operators.joins import with_group_aggregates
from fitloom.operators.metrics import vector_mse
from fitloom.operators.relational import union_tagged
from fitloom.operators.trajectories import returns
from fitloom.operators.trajectories.replay import STEP_KEYS, ReplayBuffer
from fitloom.plans.agents.log import ACTION_WIDTH, STATE_WIDTH, load_distinct_steps
from fitloom.storage import materialize, new_scratch_path


def lambda_returns(
    spark: SparkSession, data_dir: str, gamma: float = 0.99, lam: float = 0.92
) -> DataFrame:
    """Compute the discounted lambda-return and advantage of every walker step."""
    steps = _load_walker_steps(spark, data_dir)
    return returns.lambda_returns(steps, "critic_value", gamma, lam).select(
        *STEP_KEYS, "lambda_return", "advantage"
    )


def clipped_surrogate_loss(
    spark: SparkSession, data_dir: str, margin: float = 0.4
) -> DataFrame:
    """Compute the clipped policy loss and the value loss for each run."""
    steps = _load_walker_steps(spark, data_dir, "run_id", "old_prob", "new_prob")
    return returns.clipped_surrogate(
        returns.lambda_returns(steps, "critic_value"), ["run_id"], margin
    )


def replay_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample two training batches from each run's latest steps: 64 without replacement and 128 with replacement."""
    buffer = ReplayBuffer(
        load_distinct_steps(spark, data_dir, "run_id", "reward"), ["run_id"]
    )
    batches = {
        False: buffer.sample(capacity=100_000, n=64, replace=False, seed=seed),
        True: buffer.sample(capacity=200_000, n=128, replace=True, seed=seed),
    }
    return union_tagged(batches, "with_replacement").select(
        "run_id", "with_replacement", "draw_no", *STEP_KEYS, "reward"
    )


def behaviour_cloning(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit a linear policy to the training actions, save it, and evaluate the reloaded model on each phase."""
    model_path = model_path or new_scratch_path(spark, "policy")
    is_valid = is_finite_vector("state_vec", STATE_WIDTH) & is_finite_vector(
        "action_vec", ACTION_WIDTH
    )
    steps = materialize(
        load_distinct_steps(
            spark, data_dir, "phase", "state_vec", "action_vec", where=is_valid
        )
    )
    train = steps.filter(F.col("phase") == "train")
    fit_linear_head(train, "state_vec", "action_vec", (STATE_WIDTH, ACTION_WIDTH)).save(
        spark, model_path
    )
    action = DenseNetwork.load(spark, model_path).apply("state_vec")
    predicted = steps.select(
        *STEP_KEYS, "phase", "action_vec", action.alias("predicted_action")
    )
    return with_group_aggregates(
        predicted, ["phase"], phase_mse=vector_mse("action_vec", "predicted_action")
    ).drop("action_vec")


def score_logged_states(
    spark: SparkSession, data_dir: str, model_path: str
) -> DataFrame:
    """Apply a saved dense network to every logged state that is finite and matches its input dimension."""
    network = DenseNetwork.load(spark, model_path)
    is_valid = is_finite_vector("state_vec", len(network.layers[0].weights))
    states = load_distinct_steps(spark, data_dir, "state_vec", where=is_valid)
    return states.select(*STEP_KEYS, network.apply("state_vec").alias("outputs"))


def _load_walker_steps(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return load_distinct_steps(
        spark,
        data_dir,
        "reward",
        "critic_value",
        *columns,
        where=F.col("env") == "walker",
    )
