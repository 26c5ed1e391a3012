"""Text processing and genre classification pipelines for movie dialogues."""

from fitloom.plans.dialogues.genres import (
    genre_count_classifier,
    genre_tfidf_classifier,
    genre_vector_classifier,
)
from fitloom.plans.dialogues.scripts import group_text_concat, read_script_files

__all__ = [
    "genre_count_classifier",
    "genre_tfidf_classifier",
    "genre_vector_classifier",
    "group_text_concat",
    "read_script_files",
]
