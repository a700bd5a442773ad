"""Play-by-play events that feed the scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

SCORING_EVENT_TYPES = ("GOAL", "SHOT", "GEND")
EVENT_COLUMNS = ["game_id", "event_index", "session", "game_period", "event_type",
                 "event_team", "home_team", "home_goalie", "away_goalie",
                 "event_player_1", "event_player_2", "event_player_3",
                 "game_strength_state"]


def unique_events(plays: DataFrame, event_types=None) -> DataFrame:
    """Plays with feed replays removed: one row per (game_id, event_index).

    Replays are exact copies, so a hash ``distinct`` removes them; unlike a
    keep-first de-duplication it lets later filters on any event column pass
    below it into the Parquet scan. The distinct is combined map-side and
    shuffled on the whole row, so copies collapse before the shuffle and a
    game with very many events (or copies) still spreads over all tasks; the
    per-game aggregates after it are partial aggregates too.
    """
    df = plays.select(*EVENT_COLUMNS)
    if event_types is not None:
        df = df.where(F.col("event_type").isin(*event_types))
    return df.distinct()


def scoring_events(plays: DataFrame) -> DataFrame:
    """Replay-free GOAL, SHOT and GEND events, the only ones any score uses.

    Values that no score reads are null, as most events are shots and moving them is most of the
    work: players and strength of events other than goals, teams and goalies of game ends, and the
    goalie of the team that shot.
    """
    goal, end = F.col("event_type") == "GOAL", F.col("event_type") == "GEND"
    shot_by_home = F.col("event_team") == F.col("home_team")
    read = {name: goal for name in ("event_player_1", "event_player_2", "event_player_3", "game_strength_state")}
    read |= {"event_team": ~end, "home_team": ~end, "home_goalie": ~end & ~shot_by_home,
             "away_goalie": ~end & shot_by_home}
    wanted = plays.where(F.col("event_type").isin(*SCORING_EVENT_TYPES))
    return unique_events(wanted.select(*[
        F.when(read[name], F.col(name)).alias(name) if name in read else name for name in EVENT_COLUMNS]))
