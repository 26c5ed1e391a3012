"""Pipelines for precomputed embeddings and logits."""

from fitloom.plans.embeddings.vectors import (
    cross_entropy_losses,
    embedding_linear_head,
    embedding_neighbours,
    temperature_sampling,
)

__all__ = [
    "cross_entropy_losses",
    "embedding_linear_head",
    "embedding_neighbours",
    "temperature_sampling",
]
