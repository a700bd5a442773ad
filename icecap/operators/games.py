"""Games: results, the load window, failures and the resume mark."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

GAME_COLUMNS = ["game_id", "season", "session", "game_time", "game_date",
                "home_score", "away_score", "attendance"]


def _as_date(value) -> Column | None:
    if value is None:
        return None
    if isinstance(value, Column):
        return value
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.isoformat()[:10]
    return F.to_date(F.lit(str(value)))


def latest_game_info(game_info: DataFrame) -> DataFrame:
    """One result row per game: the most recently fetched one.

    A partial (map-side) max_by keeps the shuffle to one row per game and
    mapper, however often a game was fetched.
    """
    latest = F.max_by(F.struct("home_score", "away_score", "attendance", "fetched_at"),
                      F.col("fetched_at"))
    return (game_info.groupBy("game_id").agg(latest.alias("r"))
            .select("game_id", "r.home_score", "r.away_score", "r.attendance", "r.fetched_at"))


def games_with_scores(schedule: DataFrame, game_info: DataFrame) -> DataFrame:
    """Scheduled games that have a result, with Eastern date and time."""
    info = latest_game_info(game_info).drop("fetched_at")
    return (schedule.join(info, "game_id", "inner")
            .select("game_id", "season", "session",
                    F.col("est_time_convert").alias("game_time"),
                    F.col("est_date").alias("game_date"),
                    "home_score", "away_score", "attendance"))


def counted_games(schedule: DataFrame, game_info: DataFrame) -> DataFrame:
    """Regular-season games with a result: the games that are scored."""
    return games_with_scores(schedule.where(F.col("session") == "R"), game_info)


def games_to_load(schedule: DataFrame, mark=None, as_of=None) -> DataFrame:
    """Regular-season games strictly after ``mark`` and strictly before ``as_of``.

    Either bound may be None (no bound), a date, an ISO string or a Column
    (for example a scalar subquery over the stored history).
    """
    cond = F.col("session") == "R"
    mark_c, as_of_c = _as_date(mark), _as_date(as_of)
    if mark_c is not None:
        cond = cond & (F.col("est_date") > mark_c)
    if as_of_c is not None:
        cond = cond & (F.col("est_date") < as_of_c)
    return schedule.where(cond).select("game_id", "season", "session", "est_date")


def missing_games(schedule: DataFrame, game_info: DataFrame, mark=None, as_of=None) -> DataFrame:
    """Selected games for which the feed returned no result."""
    selected = games_to_load(schedule, mark, as_of)
    return (selected.join(game_info.select("game_id"), "game_id", "left_anti")
            .select("game_id", "season", "session"))


def high_water_mark(games: DataFrame, skater_scores: DataFrame) -> DataFrame:
    """One row: latest date of a stored game that has skater rows (null if none)."""
    scored = games.join(skater_scores.select("game_id"), "game_id", "left_semi")
    return scored.agg(F.max("game_date").alias("mark"))
