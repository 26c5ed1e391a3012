import math
from collections import defaultdict

import numpy as np
import pytest

from fitloom.models.networks import DenseNetwork, Layer
from fitloom.plans import agents
from tests.support import (
    assert_rows,
    finite,
    finite_vector,
    read_csv,
    read_table,
    runs_job,
    same,
)


@pytest.fixture(scope="module")
def steps(tables):
    return sorted(
        read_table(tables, "transitions", "episode_id", "step_no"),
        key=lambda step: (step.episode_id, step.step_no),
    )


@pytest.fixture(scope="module")
def walks(steps):
    """Return the ``walker`` environment's steps with lambda returns and advantages computed by backward recursion."""
    walker_steps = [step for step in steps if step.env == "walker"]
    next_targets = defaultdict(lambda: (0.0, 0.0))
    for step in reversed(walker_steps):
        reward, value = (
            x if finite(x) else 0.0 for x in (step.reward, step.critic_value)
        )
        step.result = reward + 0.99 * np.dot(
            (0.08, 0.92), next_targets[step.episode_id]
        )
        step.advantage, next_targets[step.episode_id] = step.result - value, (
            value,
            step.result,
        )
    return walker_steps


@runs_job(agents.lambda_returns)
def test_lambda_returns_match_reference(ran, walks):
    assert_rows(
        ran.rows, [(s.episode_id, s.step_no, s.result, s.advantage) for s in walks]
    )


@runs_job(agents.clipped_surrogate_loss)
def test_clipped_surrogate_loss(ran, walks):
    rows_by_run, expected = defaultdict(list), []
    for step in walks:
        if finite_vector([step.old_prob, step.new_prob]) and step.old_prob > 0:
            rows_by_run[step.run_id].append(
                (step.advantage, step.new_prob / step.old_prob)
            )
    for run_id, rows in rows_by_run.items():
        adv, ratio = np.transpose(rows)
        norm_adv = (adv - adv.mean()) / (adv.std() + 1e-8)
        actor_loss = -np.minimum(
            ratio * norm_adv, ratio.clip(0.6, 1.4) * norm_adv
        ).mean()
        critic_loss = (adv**2).mean() / 2
        expected.append(
            (run_id, len(rows), actor_loss, critic_loss, actor_loss + critic_loss)
        )
    assert_rows(ran.rows, expected)


@runs_job(agents.q_table_sweeps)
def test_q_table_matches_reference(ran, steps):
    transitions = defaultdict(list)
    for step in steps:
        vectors = (step.state_vec, step.action_vec, step.next_state_vec)
        if (
            step.env == "cards"
            and finite(step.reward)
            and all(map(finite_vector, vectors))
        ):
            state, action, next_state = (
                tuple(map(math.floor, vector)) for vector in vectors
            )
            transitions[state, action].append(
                (step.reward, None if step.done else next_state)
            )
    q = defaultdict(dict)
    for _ in range(10):
        max_q = {state: max(values.values()) for state, values in q.items()}
        for (state, action), visits in transitions.items():
            target = np.mean(
                [
                    reward + 0.1 * max_q.get(next_state, 0)
                    for reward, next_state in visits
                ]
            )
            q[state][action] = 0.05 * q[state].get(action, 0) + 0.95 * target
    greedy = {
        state: min(values, key=lambda action: (-round(values[action], 9), action))
        for state, values in q.items()
    }
    expected = [
        (
            ",".join(map(str, state)),
            ",".join(map(str, action)),
            len(visits),
            q[state][action],
            action == greedy[state],
        )
        for (state, action), visits in transitions.items()
    ]
    assert_rows(ran.rows, expected)


@runs_job(agents.replay_sample)
def test_replay_samples_match_logged_steps_per_run(ran, steps):
    rewards_by_run = defaultdict(dict)
    samples = defaultdict(list)
    for step in steps:
        rewards_by_run[step.run_id][step.episode_id, step.step_no] = step.reward
    for row in sorted(ran.rows):
        assert same(
            row.reward, rewards_by_run[row.run_id][row[3:5]]
        ) and row.draw_no == len(samples[row[:2]])
        samples[row[:2]].append(row[3:5])
    for run_id, rewards in rewards_by_run.items():
        assert len(samples[run_id, True]) == 128
        assert (
            len(samples[run_id, False])
            == len(set(samples[run_id, False]))
            == min(64, len(rewards))
        )


@runs_job(agents.behaviour_cloning)
def test_cloned_policy_matches_numpy(ran, steps):
    valid = [
        step
        for step in steps
        if finite_vector(step.state_vec, 19) and finite_vector(step.action_vec, 5)
    ]
    x = np.array([[*step.state_vec, 1] for step in valid])
    y = np.array([step.action_vec for step in valid])
    phases = np.array([step.phase for step in valid])
    actions = x @ np.linalg.lstsq(x[phases == "train"], y[phases == "train"])[0]
    mse = {phase: ((actions - y)[phases == phase] ** 2).mean() for phase in set(phases)}
    expected = [
        (step.episode_id, step.step_no, step.phase, action, mse[step.phase])
        for step, action in zip(valid, actions)
    ]
    assert_rows(ran.rows, expected)


def test_saved_network_scores_states_matching_input_dimension(
    spark, tables, steps, out
):
    rng = np.random.default_rng(0)
    hidden = Layer(rng.normal(size=(3, 7)), rng.normal(size=7), "relu")
    output = Layer(rng.normal(size=(7, 2)), np.ones(2))
    DenseNetwork([hidden, output]).save(spark, out)
    expected = [
        (
            step.episode_id,
            step.step_no,
            (step.state_vec @ hidden.weights + hidden.bias).clip(0) @ output.weights
            + 1,
        )
        for step in steps
        if finite_vector(step.state_vec, 3)
    ]
    assert_rows(agents.score_logged_states(spark, tables, out), expected)


@runs_job(agents.run_learning_curves)
def test_learning_curve_output_is_partitioned_by_run(ran):
    rows = ran.rows
    run_ids = {row.run_id for row in rows}
    written = [
        (run_id, int(record["epoch_no"]))
        for run_id in run_ids
        for record in read_csv(f"{ran.out}/curves/run_id={run_id}", ";")
    ]
    assert_rows(written, [row[:2] for row in rows])
    summary = [
        (int(record["run_id"]), int(record["epoch_no"]))
        for record in read_csv(f"{ran.out}/summary", ";")
    ]
    assert_rows(summary, [row[:2] for row in rows if row.is_best])
