"""Goalie scoring: shots charged to the net, game outcomes and points."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from icecap.functions.names import normalize_name
from icecap.functions.scoring import goalie_fpts
from icecap.operators.events import scoring_events
from icecap.operators.games import counted_games, latest_game_info
from icecap.operators.skaters import goalie_rows
from icecap.rules import GoalieRules


def _charged_shots(events: DataFrame) -> DataFrame:
    """Each SHOT or GOAL before period 5 with the feed name of the goalie in the opposing net."""
    shots = events.where(F.col("event_type").isin("SHOT", "GOAL") & (F.col("game_period") < 5))
    goalie = (F.when(F.col("event_team") == F.col("home_team"), F.col("away_goalie"))
              .when(F.col("event_team") != F.col("home_team"), F.col("home_goalie")))
    return shots.select("game_id", "event_index", "event_type",
                        goalie.alias("goalie"))


def defending_goalie(events: DataFrame) -> DataFrame:
    """Each SHOT or GOAL before period 5 with the goalie in the opposing net.

    Null when the event team is unknown or that net is empty.
    """
    return _charged_shots(events).withColumn("goalie", normalize_name("goalie"))


def goalie_saves(charged: DataFrame, rules: GoalieRules = GoalieRules()) -> DataFrame:
    """Saves (SHOT) and goals against (GOAL) per game and goalie, and the save bonus."""
    per = (charged.where(F.col("goalie").isNotNull())
           .groupBy("game_id", "goalie")
           .agg(F.count_if(F.col("event_type") == "SHOT").alias("sv"),
                F.count_if(F.col("event_type") == "GOAL").alias("ga")))
    return per.withColumn("sv_bns", (F.col("sv") >= rules.saves_bonus_at).cast("int"))


def count_saves(events: DataFrame, rules: GoalieRules = GoalieRules()) -> DataFrame:
    """``goalie_saves`` of ``defending_goalie``, with each name spelled once a game, not once a shot."""
    per = goalie_saves(_charged_shots(events), rules)
    return (per.groupBy("game_id", normalize_name("goalie").alias("goalie"))
            .agg(F.sum("sv").alias("sv"), F.sum("ga").alias("ga"))
            .withColumn("sv_bns", (F.col("sv") >= rules.saves_bonus_at).cast("int")))


def game_end_state(events: DataFrame) -> DataFrame:
    """Period of each game's first GEND event and whether it is past regulation."""
    ends = events.where(F.col("event_type") == "GEND")
    last = F.min_by("game_period", "event_index")
    return (ends.groupBy("game_id").agg(last.alias("last_period"))
            .withColumn("overtime", (F.col("last_period") > 3).cast("int")))


def goalie_context(saves: DataFrame, goalies: DataFrame, ends: DataFrame,
                   results: DataFrame) -> DataFrame:
    """Side, team and opponent of each charged goalie, the overtime flag and final score."""
    box = goalies.withColumnRenamed("player", "goalie")
    return (saves.select("game_id", "goalie")
            .join(box, ["game_id", "goalie"], "left")
            .join(ends.select("game_id", "overtime"), "game_id", "left")
            .join(results.select("game_id", "home_score", "away_score"), "game_id", "left")
            .select("game_id", "goalie", "team", "opponent", "is_home", "overtime",
                    "home_score", "away_score"))


def outcome_flags(df: DataFrame) -> DataFrame:
    """Win, shutout and overtime loss (0/1) from side, final score and overtime.

    A home goalie wins when the home score is higher, an away goalie otherwise
    (so a tie counts as an away win); a shutout is a win with either score 0.
    """
    home = F.col("is_home") == 1
    home_win = F.col("home_score") > F.col("away_score")
    win = (home & home_win) | (~home & ~home_win)
    shutout = win & ((F.col("home_score") == 0) | (F.col("away_score") == 0))
    otl = ~win & (F.col("overtime") == 1)
    return df.select("*", win.cast("int").alias("win"), shutout.cast("int").alias("shutout"),
                     otl.cast("int").alias("otl"))


def goalie_outcomes(context: DataFrame) -> DataFrame:
    """Outcome flags of goalies that have a side and a result."""
    known = context.where(F.col("is_home").isNotNull() & F.col("home_score").isNotNull())
    return outcome_flags(known).select("game_id", "goalie", "is_home", "win", "shutout", "otl")


def goalie_points(outcomes: DataFrame, saves: DataFrame,
                  rules: GoalieRules = GoalieRules()) -> DataFrame:
    return (outcomes.join(saves, ["game_id", "goalie"], "inner")
            .select("game_id", "goalie", goalie_fpts(rules).alias("fpts")))


def score_goalie_games(plays: DataFrame, box: DataFrame, schedule: DataFrame,
                       game_info: DataFrame, rules: GoalieRules = GoalieRules(),
                       games: DataFrame | None = None,
                       events: DataFrame | None = None) -> DataFrame:
    """One fantasy score row per charged goalie and counted regular-season game.

    A charged goalie without a goalie box row keeps its row, with null side,
    team and points. ``events`` may pass replay-free scoring events already
    taken from ``plays``. The output carries ``season`` for partitioned writes.
    """
    counted = counted_games(schedule, game_info)
    if games is not None:
        counted = counted.join(games.select("game_id"), "game_id", "left_semi")
    if events is None:
        events = scoring_events(plays)
    events = events.join(counted.select("game_id"), "game_id", "left_semi")
    saves = count_saves(events, rules)
    box = goalie_rows(box.join(counted.select("game_id"), "game_id", "left_semi")).withColumnRenamed("player", "goalie")
    rows = (saves.join(counted.select("game_id", "season", "home_score", "away_score"),
                       "game_id", "inner")
            .join(box, ["game_id", "goalie"], "left")
            .join(game_end_state(events).select("game_id", "overtime"), "game_id", "left"))
    scored = outcome_flags(rows)
    return scored.select(
        "game_id", F.col("goalie").alias("player"), "team", "opponent",
        F.col("sv").cast("int").alias("sv"), F.col("ga").cast("int").alias("ga"),
        "sv_bns", "win", "shutout", "otl", goalie_fpts(rules).alias("fpts"), "season")


def goalie_results(schedule: DataFrame, game_info: DataFrame) -> DataFrame:
    """Final score of each counted game (for outcome and context steps)."""
    return counted_games(schedule, game_info).select("game_id", "home_score", "away_score")


def latest_results(game_info: DataFrame) -> DataFrame:
    """Final score of every game with a result, scheduled or not."""
    return latest_game_info(game_info).select("game_id", "home_score", "away_score")
