"""Dataset preparation and summary statistics."""

from fitloom.plans.datasets.moments import (
    merge_stored_moments,
    stream_running_moments,
    track_event_files,
)
from fitloom.plans.datasets.splits import (
    ordered_trim,
    random_split,
    shuffled_minibatches,
    synthetic_regression_rows,
    undersample_majority,
    zip_by_position,
)

__all__ = [
    "merge_stored_moments",
    "ordered_trim",
    "random_split",
    "shuffled_minibatches",
    "stream_running_moments",
    "synthetic_regression_rows",
    "track_event_files",
    "undersample_majority",
    "zip_by_position",
]
