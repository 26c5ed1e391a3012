"""Pipelines for quiz chatbot messages."""

from fitloom.plans.chat.messages import (
    quiz_confusion,
    score_message_files,
    stream_quiz_scores,
    stream_throttle,
    throttle_message_files,
)

__all__ = [
    "quiz_confusion",
    "score_message_files",
    "stream_quiz_scores",
    "stream_throttle",
    "throttle_message_files",
]
