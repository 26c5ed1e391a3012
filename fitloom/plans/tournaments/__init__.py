"""Player ratings from the results of a team quiz game."""

from fitloom.plans.tournaments.ratings import (
    player_skill_em,
    player_skill_ratings,
    team_rank_forecast,
    team_rank_forecast_em,
    tournament_difficulty,
)
from fitloom.plans.tournaments.seasons import tournament_answer_table

__all__ = [
    "player_skill_em",
    "player_skill_ratings",
    "team_rank_forecast",
    "team_rank_forecast_em",
    "tournament_answer_table",
    "tournament_difficulty",
]
