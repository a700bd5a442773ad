"""Skater scoring: box scores plus shootout goals and shorthanded points."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from icecap.functions.names import normalize_name
from icecap.functions.scoring import skater_bonus_flags, skater_fpts
from icecap.operators.games import counted_games
from icecap.operators.events import scoring_events
from icecap.rules import SkaterRules

SKATER_COLUMNS = ["player", "position", "game_id", "team", "opponent", "is_home",
                  "toi_all", "toi_pp", "g", "a", "s", "bs"]


def unique_box_scores(box: DataFrame) -> DataFrame:
    """Box-score rows with exact repeats removed."""
    return box.distinct()


def bonus_flags(box: DataFrame, rules: SkaterRules = SkaterRules()) -> DataFrame:
    """Box-score rows (normalised names) with the four 0/1 bonus flags."""
    flags = skater_bonus_flags(rules)
    return (unique_box_scores(box)
            .select(normalize_name("player").alias("player"), "game_id", "team",
                    "g", "a", "s", "bs", *[c.alias(n) for n, c in flags.items()]))


def split_by_role(box: DataFrame) -> DataFrame:
    """Rows labelled goalie (position G) or skater; null positions are in neither."""
    return (unique_box_scores(box).where(F.col("position").isNotNull())
            .select(normalize_name("player").alias("player"), "game_id", "team", "position",
                    F.when(F.col("position") == "G", "goalie").otherwise("skater").alias("role")))


def skater_rows(box: DataFrame, games: DataFrame | None = None) -> DataFrame:
    """Replay-free skater box rows with display names.

    ``games`` (game_id and further columns) picks games and adds its columns. Rows are shuffled
    once, by game: that join, the removal of repeats and joins on the game can all use it, and
    the rows of a game stay side by side, where they compress well.
    """
    skaters = box.where(F.col("position").isNotNull() & (F.col("position") != "G")).repartition("game_id")
    if games is not None:
        skaters = skaters.join(games, "game_id")
    return unique_box_scores(skaters).withColumn("player", normalize_name("player"))


def goalie_rows(box: DataFrame) -> DataFrame:
    """Replay-free goalie box rows (identity columns) with display names."""
    return (box.where(F.col("position") == "G")
            .select(normalize_name("player").alias("player"), "team", "opponent",
                    "game_id", "is_home").distinct())


def skater_points(box: DataFrame, rules: SkaterRules = SkaterRules()) -> DataFrame:
    """Points of each skater row from its own counts (no shootout or shorthanded)."""
    return skater_rows(box).select("player", "game_id", "team",
                                   skater_fpts(rules).alias("fpts"))


def shootout_goals(events: DataFrame) -> DataFrame:
    """Shootout goals per scorer and regular-season game (period 5 GOAL events)."""
    goals = events.where((F.col("event_type") == "GOAL") & (F.col("game_period") == 5)
                         & (F.col("session") == "R"))
    return (goals.select("game_id", normalize_name("event_player_1").alias("player"))
            .where(F.col("player").isNotNull())
            .groupBy("game_id", "player").agg(F.count(F.lit(1)).alias("sog")))


def shorthanded_points(events: DataFrame, rules: SkaterRules = SkaterRules()) -> DataFrame:
    """One point per credited player (scorer and assists) on shorthanded goals."""
    goals = events.where((F.col("event_type") == "GOAL")
                         & F.col("game_strength_state").isin(*rules.shorthanded_states))
    credited = F.explode(F.array("event_player_1", "event_player_2", "event_player_3"))
    return (goals.select("game_id", credited.alias("raw"))
            .where(F.col("raw").isNotNull())
            .select("game_id", normalize_name("raw").alias("player"))
            .groupBy("game_id", "player").agg(F.count(F.lit(1)).alias("shp")))


def _by_game(points: DataFrame, name: str) -> DataFrame:
    """One row per game: ``name``, a map from player to that player's count."""
    entries = F.collect_list(F.struct("player", name))
    return (points.where(F.col("player").isNotNull()).groupBy("game_id")
            .agg(F.map_from_entries(entries).alias(f"_{name}")))


def attach_special_points(skaters: DataFrame, sog: DataFrame, shp: DataFrame) -> DataFrame:
    """Skater rows with sog and shp (one row per game and player) added; missing is 0.

    Null names never match, so an unassisted goal credits nobody. The few special points of a game
    are joined as one row, so skater rows already dealt by game are not shuffled again.
    """
    rows = (skaters.join(_by_game(sog, "sog"), "game_id", "left")
            .join(_by_game(shp, "shp"), "game_id", "left"))
    return rows.withColumns({name: F.coalesce(F.try_element_at(f"_{name}", "player"), F.lit(0))
                             for name in ("sog", "shp")}).drop("_sog", "_shp")


def score_skater_games(box: DataFrame, plays: DataFrame, schedule: DataFrame,
                       game_info: DataFrame, rules: SkaterRules = SkaterRules(),
                       games: DataFrame | None = None,
                       events: DataFrame | None = None) -> DataFrame:
    """One fantasy score row per skater and counted regular-season game.

    ``games`` may restrict the load (any frame with game_id); by default every
    counted game is scored. ``events`` may pass replay-free scoring events
    already taken from ``plays`` (shared with the goalie scores). The output
    carries ``season`` for partitioned writes.
    """
    counted = counted_games(schedule, game_info).select("game_id", "season")
    if games is not None:
        counted = counted.join(games.select("game_id"), "game_id", "left_semi")
        # A load is often a few games of a long feed: only their rows are then shuffled.
        box = box.join(games.select("game_id"), "game_id", "left_semi")
    if events is None:
        events = scoring_events(plays)
    events = events.join(counted.select("game_id"), "game_id", "left_semi")
    rows = attach_special_points(skater_rows(box, counted), shootout_goals(events),
                                 shorthanded_points(events, rules))
    sog, shp = F.col("sog").cast("int"), F.col("shp").cast("int")
    return rows.select(*SKATER_COLUMNS, sog.alias("sog"), shp.alias("shp"),
                       skater_fpts(rules, sog, shp).alias("fpts"), "season")
