"""Experience replay buffers built from logged steps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.operators.ordering import with_row_index
from fitloom.operators.sampling import (
    sample_with_replacement,
    sample_without_replacement,
)

STEP_KEYS = ["episode_id", "step_no"]


class ReplayBuffer:
    """Replay buffer that indexes each group's steps once, most recent first, for repeated sampling."""

    def __init__(self, log: DataFrame, by: Sequence[str]):
        self._by = list(by)
        self._steps = with_row_index(
            log, [F.desc(key) for key in STEP_KEYS], by, name="_age", size="_logged"
        )

    def sample(self, capacity: int, n: int, replace: bool, seed: int = 0) -> DataFrame:
        """Sample ``n`` of the latest ``capacity`` steps in each group, numbered by ``draw_no``."""
        recent_steps = self._steps.filter(F.col("_age") < capacity).withColumn(
            "_logged", F.least("_logged", F.lit(capacity))
        )
        if replace:
            sampled = sample_with_replacement(
                recent_steps, self._by, "_age", "_logged", n, seed
            )
        else:
            sampled = sample_without_replacement(
                recent_steps, self._by, STEP_KEYS, n, seed
            )
        return sampled.drop("_age", "_logged")
