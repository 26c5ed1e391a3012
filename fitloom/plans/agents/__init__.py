"""Jobs that process reinforcement learning agent logs."""

from fitloom.plans.agents.games import playout_visit_scores, q_table_sweeps, td_targets
from fitloom.plans.agents.policies import (
    behaviour_cloning,
    clipped_surrogate_loss,
    lambda_returns,
    replay_sample,
    score_logged_states,
)
from fitloom.plans.agents.progress import (
    episode_returns,
    roc_curve_auc,
    run_learning_curves,
    running_episode_reward,
)

__all__ = [
    "behaviour_cloning",
    "clipped_surrogate_loss",
    "episode_returns",
    "lambda_returns",
    "playout_visit_scores",
    "q_table_sweeps",
    "replay_sample",
    "roc_curve_auc",
    "run_learning_curves",
    "running_episode_reward",
    "score_logged_states",
    "td_targets",
]
