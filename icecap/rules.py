"""Scoring weights, thresholds and roster limits.

Every value is a keyword argument with the contest site's published default,
so a different scoring system is a different ``Rules`` object, not new code.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class SkaterRules:
    # Points per goal, assist, shot on goal, blocked shot, shorthanded point
    # and shootout goal.
    goal: float = 8.5
    assist: float = 5.0
    shot: float = 1.5
    block: float = 1.3
    shorthanded_point: float = 2.0
    shootout_goal: float = 1.5
    # Bonuses (they add up): 3+ goals, 5+ shots, 3+ blocks, 3+ points.
    hat_trick_goals: int = 3
    shots_bonus_at: int = 5
    blocks_bonus_at: int = 3
    points_bonus_at: int = 3
    hat_trick_bonus: float = 3.0
    shots_bonus: float = 3.0
    blocks_bonus: float = 3.0
    points_bonus: float = 3.0
    # Strength states (scoring team first) that make a goal shorthanded.
    shorthanded_states: tuple = ("4v5", "3v5", "3v4")


@dataclass(frozen=True)
class GoalieRules:
    # Points per win, save, goal against, shutout and overtime loss, and the
    # bonus for 35 or more saves.
    win: float = 6.0
    save: float = 0.7
    goal_against: float = -3.5
    shutout: float = 4.0
    overtime_loss: float = 2.0
    saves_bonus: float = 3.0
    saves_bonus_at: int = 35


@dataclass(frozen=True)
class FormRules:
    skater_games: int = 20
    goalie_games: int = 15
    skater_since: str = "2021-10-01"
    goalie_from_season: int = 20222023


@dataclass(frozen=True)
class LineupRules:
    salary_cap: int = 50000
    skaters: int = 8
    min_centres: int = 2
    min_wings: int = 3
    min_defence: int = 2
    # Memory for the walk back (one byte per state and candidate); larger
    # groups are solved exactly in chunks with one more forward pass.
    max_decision_bytes: int = 1 << 28


@dataclass(frozen=True)
class Rules:
    skater: SkaterRules = field(default_factory=SkaterRules)
    goalie: GoalieRules = field(default_factory=GoalieRules)
    form: FormRules = field(default_factory=FormRules)
    lineup: LineupRules = field(default_factory=LineupRules)
    players_per_team: int = 20


DEFAULT_RULES = Rules()
