"""Reinforcement learning operators over logged trajectories.

A log has one row per ``episode_id`` and ``step_no``, with a ``reward`` and any other columns an operator requires.
"""
