"""Detect defects in chat transcripts and repair their role order at minimum edit cost."""

from fitloom.llm.conversations.edits import EditCosts
from fitloom.llm.conversations.repair import repair_conversations, repaired_turns
from fitloom.llm.conversations.reports import COUNTS, report_repairs

__all__ = [
    "COUNTS",
    "EditCosts",
    "repair_conversations",
    "repaired_turns",
    "report_repairs",
]
