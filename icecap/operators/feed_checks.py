"""Checks of the landed feeds: games whose sources disagree, and names that players share."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from icecap.functions.names import normalize_name
from icecap.operators.events import unique_events
from icecap.operators.games import counted_games
from icecap.operators.salaries import resolve_aliases
from icecap.operators.skaters import unique_box_scores

SHOOTOUT = 5


def compare_feeds(box: DataFrame, plays: DataFrame, schedule: DataFrame, game_info: DataFrame) -> DataFrame:
    """Goals and shots of both sides of each game by final score, play-by-play and box scores.

    A won shootout counts one goal in the final score, so the other two sources get one as well.
    Events and box scores are counted per game in one aggregate; a missing source counts 0.
    """
    events = unique_events(plays, ("GOAL", "SHOT")).where("event_team IS NOT NULL")
    goal, shootout = F.col("event_type") == "GOAL", F.col("game_period") == SHOOTOUT
    counts = {"play_goals": goal & ~shootout, "play_shots": ~shootout, "shootout": goal & shootout}
    from_plays = events.select("game_id", (F.col("event_team") == F.col("home_team")).cast("int").alias("is_home"),
                               *[when.cast("long").alias(name) for name, when in counts.items()])
    from_box = unique_box_scores(box).select("game_id", "is_home", F.col("g").cast("long").alias("box_goals"),
                                             F.col("s").cast("long").alias("box_shots"))
    figures = [*counts, "box_goals", "box_shots"]
    per_game = from_plays.unionByName(from_box, allowMissingColumns=True).groupBy("game_id").agg(*[
        F.coalesce(F.sum(F.when(F.col("is_home") == side, F.col(name))), F.lit(0)).alias(f"{name}_{side}")
        for name in figures for side in (0, 1)])
    games = counted_games(schedule, game_info).join(per_game, "game_id", "left").fillna(0)

    def side(is_home: int):
        won = (F.col(f"shootout_{is_home}") > F.col(f"shootout_{1 - is_home}")).cast("long")
        return F.struct(
            F.lit(is_home).alias("is_home"),
            F.col("home_score" if is_home else "away_score").cast("long").alias("final_goals"),
            (F.col(f"play_goals_{is_home}") + won).alias("play_goals"),
            (F.col(f"box_goals_{is_home}") + won).alias("box_goals"),
            F.col(f"play_shots_{is_home}").alias("play_shots"), F.col(f"box_shots_{is_home}").alias("box_shots"))

    sides = games.select("game_id", F.explode(F.array(side(1), side(0))).alias("side")).select("game_id", "side.*")
    return sides.withColumn("agree", (F.col("final_goals") == F.col("play_goals"))
                            & (F.col("final_goals") == F.col("box_goals"))
                            & (F.col("play_shots") == F.col("box_shots")))


def disagreeing_games(compared: DataFrame) -> DataFrame:
    """Both sides of every game in which a side disagrees."""
    return compared.join(compared.where("NOT agree").select("game_id").distinct(), "game_id", "left_semi")


def find_namesakes(box: DataFrame, schedule: DataFrame, salary_files: DataFrame, aliases: DataFrame) -> DataFrame:
    """Names that played for two teams on one date, with each team's games and site ids.

    Nobody plays twice in one night, so such a name belongs to several players; a traded
    player's dates don't overlap.
    """
    rows = (box.select("player", "team", "game_id").distinct()
            .select(normalize_name("player").alias("player"), "team", "game_id").where("player IS NOT NULL")
            .join(schedule.select("game_id", F.col("est_date").alias("day")), "game_id"))
    clashes = (rows.groupBy("player", "day").agg(F.min("team").alias("one"), F.max("team").alias("other"))
               .where("one <> other").select("player", "day", F.lit(True).alias("clash")))
    teams = (rows.join(clashes.select("player").distinct(), "player", "left_semi")
             .join(clashes, ["player", "day"], "left").groupBy("player", "team").agg(
                 F.count_distinct("game_id").alias("games"), F.min("day").alias("first_date"),
                 F.max("day").alias("last_date"), F.count_distinct(F.when(F.col("clash"), F.col("day"))).alias("clashes")))
    site = salary_files.select(F.col("name").alias("resolved"), F.col("team_abbrev").alias("team"), "id").distinct()
    ids = (resolve_aliases(teams.select("player", "team"), aliases).join(site, ["resolved", "team"])
           .groupBy("player", "team").agg(F.sort_array(F.collect_set("id")).alias("ids")))
    return teams.join(ids, ["player", "team"], "left").withColumn(
        "ids", F.coalesce("ids", F.array().cast("array<bigint>")))
