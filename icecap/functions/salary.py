"""Salary-file column expressions: position flags, matchup and name keys."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from icecap.functions.names import trim_unicode

# Roster-position substrings that set the c, w, d, g and util flags.
POSITION_FLAGS = {"c": "C", "w": "W", "d": "D", "g": "G", "util": "UTIL"}


def position_flags(roster_position: str = "roster_position") -> dict[str, Column]:
    """Five independent, case-sensitive substring tests on the roster position."""
    return {name: F.col(roster_position).contains(token)
            for name, token in POSITION_FLAGS.items()}


def matchup(game_info: str = "game_info", team: str = "team_abbrev") -> dict[str, Column]:
    """Away team, home team and opponent from ``AWAY@HOME ...`` game text.

    The opponent is the away team when the player's team is home and the home
    team when it differs; null when the text has no matchup.
    """
    teams = F.regexp_substr(F.col(game_info), F.lit(r"(?U)\w+@\w+"))
    away = F.split_part(teams, F.lit("@"), F.lit(1))
    home = F.split_part(teams, F.lit("@"), F.lit(2))
    opp = (F.when(F.col(team) == home, away).when(F.col(team) != home, home))
    return {"away": away, "home": home, "opp": opp}


def full_name_key(name: Column) -> dict[str, Column]:
    """Initial and 7-letter surname prefix of a full name ('J.T. Miller' -> J, Miller)."""
    first = F.regexp_substr(name, F.lit(r"(?U)\w"))
    last = trim_unicode(F.regexp_substr(name, F.lit(r"(?U)\s\w+ ?'?\w*")))
    return {"first": first, "last7": F.substring(last, 1, 7)}


def short_name_key(text: Column) -> dict[str, Column]:
    """Initial and 7-letter surname prefix of an 'F. Surname' page name; null if none."""
    f_last = F.regexp_substr(text, F.lit(r"(?U)[A-Z]. \w+ ?'?\w*"))
    return {"first": F.substring(f_last, 1, 1), "last7": F.substring(f_last, 4, 7)}
