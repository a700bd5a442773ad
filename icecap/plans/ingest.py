"""Scoring loads and the incremental ingest into the stored history."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icecap.operators.events import scoring_events
from icecap.operators.games import GAME_COLUMNS, counted_games, games_to_load, latest_game_info
from icecap.operators.goalies import score_goalie_games
from icecap.operators.skaters import score_skater_games
from icecap.rules import DEFAULT_RULES, Rules
from icecap.session import scratch_path
from icecap.sources.feeds import FeedTables
from icecap.sources.history import HistoryStore, ScoredLoad


def _counted(tables: FeedTables, games: DataFrame | None, info: DataFrame) -> DataFrame:
    counted = counted_games(tables.schedule(), info)
    if games is not None:
        counted = counted.join(games.select("game_id"), "game_id", "left_semi")
    return counted


def score_load(tables: FeedTables, games: DataFrame | None = None,
               rules: Rules = DEFAULT_RULES, game_info: DataFrame | None = None,
               events: DataFrame | None = None) -> ScoredLoad:
    """Games, skater scores and goalie scores of one load (all counted games by default).

    ``events`` may pass the load's replay-free scoring events (see
    ``score_and_stage``); otherwise each score takes them from the plays.
    """
    schedule = tables.schedule()
    info = game_info if game_info is not None else tables.game_info()
    counted = _counted(tables, games, info)
    box, plays = tables.box_scores(), tables.plays()
    skaters = score_skater_games(box, plays, schedule, info, rules.skater, games, events)
    goalies = score_goalie_games(plays, box, schedule, info, rules.goalie, games, events)
    return ScoredLoad(counted.select(*GAME_COLUMNS), skaters, goalies)


def score_and_stage(tables: FeedTables, path: str, games: DataFrame | None = None,
                    rules: Rules = DEFAULT_RULES,
                    game_info: DataFrame | None = None) -> ScoredLoad:
    """Score a load with one pass over the plays and stage it under ``path``.

    The play-by-play is the largest feed. Its replay-free GOAL, SHOT and GEND
    rows of the load's games are written once; skater and goalie scores (and
    all of their branches) read that smaller table instead of each scanning
    and shuffling the plays again.
    """
    spark = tables.spark
    info = game_info if game_info is not None else tables.game_info()
    counted = _counted(tables, games, info)
    events = scoring_events(tables.plays()).join(counted.select("game_id"), "game_id",
                                                 "left_semi")
    events.write.mode("overwrite").parquet(f"{path}/events")
    staged = spark.read.parquet(f"{path}/events")
    return stage(score_load(tables, games, rules, info, staged), path)


def score_role(tables: FeedTables, path: str, role: str, rules: Rules = DEFAULT_RULES) -> ScoredLoad:
    """Every counted game and the scores of one role ("skater" or "goalie"), staged under ``path``.

    The other role's scores are not worked out unless they are read.
    """
    load = score_load(tables, rules=rules)
    staged = {}
    for name in ("games", f"{role}s"):
        getattr(load, name).write.parquet(f"{path}/{name}")
        staged[name] = tables.spark.read.parquet(f"{path}/{name}")
    return replace(load, **staged)


def stage(load: ScoredLoad, path: str) -> ScoredLoad:
    """Write a load once to shared storage and read it back.

    The three appends then read the same fixed rows, the lineage is cut, and a
    lost executor recomputes from the staged files instead of the feeds.
    """
    spark = load.games.sparkSession
    for name, df in (("games", load.games), ("skaters", load.skaters),
                     ("goalies", load.goalies)):
        df.write.mode("overwrite").parquet(f"{path}/{name}")
    return ScoredLoad(*(spark.read.parquet(f"{path}/{n}")
                        for n in ("games", "skaters", "goalies")))


def with_result_time(rows: DataFrame, game_info: DataFrame) -> DataFrame:
    """Rows of games with the time that the newest result of their game was fetched."""
    # A missing time counts as the oldest, so that keys stay comparable.
    fetched = F.coalesce("fetched_at", F.timestamp_seconds(F.lit(0))).alias("fetched_at")
    return rows.join(latest_game_info(game_info).select("game_id", fetched), "game_id")


def append_history(store: HistoryStore, load: ScoredLoad, game_info: DataFrame) -> None:
    """Append a staged load; scores first and games last, each anti-joined on its key.

    ``game_info`` holds the results that the load was scored with.
    """
    store.append("skater_dfs", load.skaters)
    store.append("goalie_dfs", with_result_time(load.goalies, game_info))
    store.append("games", with_result_time(load.games, game_info))


def store_history(tables: FeedTables, root: str, rules: Rules = DEFAULT_RULES) -> HistoryStore:
    """Score every counted game once and store it under ``root``."""
    store = HistoryStore(tables.spark, root)
    load = score_and_stage(tables, scratch_path(tables.spark, "scores"), rules=rules)
    append_history(store, load, tables.game_info())
    return store


def ingest_candidates(schedule: DataFrame, store: HistoryStore, as_of=None) -> DataFrame:
    """Regular-season games before ``as_of`` that the store lacks.

    These are the games after the stored high-water mark plus any older game
    that never made it into the store (a failed or interrupted earlier load):
    together, every game of the window that is not stored.
    """

    stored = store.games()
    window = games_to_load(schedule, None, as_of)
    return window.join(stored.select("game_id"), "game_id", "left_anti")


def incremental_ingest(tables: FeedTables, store: HistoryStore, as_of=None,
                       rules: Rules = DEFAULT_RULES, game_info: DataFrame | None = None) -> DataFrame:
    """Score and append the games the store lacks; return the games appended.

    Scheduled candidates without a result are appended to the failure log and
    stay candidates for the next run.
    """
    spark = tables.spark
    info = game_info if game_info is not None else tables.game_info()
    candidates = ingest_candidates(tables.schedule(), store, as_of)
    staging = scratch_path(spark, "ingest")
    candidates.write.parquet(f"{staging}/candidates")
    candidates = spark.read.parquet(f"{staging}/candidates")
    failed = candidates.join(info.select("game_id"), "game_id", "left_anti")
    store.append_failures(failed)
    load = score_and_stage(tables, staging, candidates, rules, info)
    append_history(store, load, info)
    return load.games.select(*GAME_COLUMNS)
