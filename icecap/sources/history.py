"""The stored history: games, skater scores and goalie scores.

Three Parquet tables under one root, partitioned by season so that reads for
recent seasons prune the rest. Appends are idempotent: each table is
anti-joined on its own key before it is written, and games are written last,
so a run that stops part-way is completed by the next one without duplicates.
Games and goalie scores carry the time their result was fetched. A revised result
is appended beside the old one, and reads show the newest of each game.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icecap.rules import FormRules

GAMES_SCHEMA = ("game_id BIGINT, session STRING, game_time STRING, game_date DATE, "
                "home_score INT, away_score INT, attendance INT, fetched_at TIMESTAMP, season INT")
SKATERS_SCHEMA = ("player STRING, position STRING, game_id BIGINT, team STRING, "
                  "opponent STRING, is_home INT, toi_all DOUBLE, toi_pp DOUBLE, g INT, a INT, "
                  "s INT, bs INT, sog INT, shp INT, fpts DOUBLE, season INT")
GOALIES_SCHEMA = ("game_id BIGINT, player STRING, team STRING, opponent STRING, sv INT, "
                  "ga INT, sv_bns INT, win INT, shutout INT, otl INT, fpts DOUBLE, fetched_at TIMESTAMP, "
                  "season INT")
FAILURES_SCHEMA = "game_id BIGINT, season INT, session STRING"

TABLES = {
    "games": (GAMES_SCHEMA, ["game_id", "fetched_at"]),
    "skater_dfs": (SKATERS_SCHEMA, ["player", "team", "game_id"]),
    "goalie_dfs": (GOALIES_SCHEMA, ["game_id", "player", "fetched_at"]),
}

# Each skater's games since October 2021, numbered newest first.
GAMES_NEWEST_FIRST = """
SELECT player, game_id, game_date, fpts,
       row_number() OVER (PARTITION BY player
                          ORDER BY game_date DESC, game_id DESC, fpts DESC NULLS LAST) AS gm
FROM skater_dfs JOIN games USING (game_id)
WHERE session = 'R' AND game_date >= DATE '2021-10-01'
"""


@dataclass
class ScoredLoad:
    """Games with their skater and goalie scores."""

    games: DataFrame
    skaters: DataFrame
    goalies: DataFrame


def season_of(day: str) -> int:
    """Season that a date (yyyy-mm-dd) belongs to, such as 20212022; seasons change in August."""
    start = int(day[:4]) - (int(day[5:7]) < 8)
    return start * 10000 + start + 1


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


class HistoryStore:
    """Scored history kept as season-partitioned Parquet under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        """A stored table; of games and goalie scores, the rows of each game's newest result."""
        rows = self._rows(name)
        if "fetched_at" not in rows.columns:
            return rows
        newest = rows.groupBy("game_id").agg(F.max("fetched_at").alias("fetched_at"))
        return rows.join(newest, ["game_id", "fetched_at"], "left_semi")

    def _rows(self, name: str) -> DataFrame:
        schema, _ = TABLES[name]
        if not _exists(self.spark, self.path(name)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def games(self) -> DataFrame:
        return self.read("games")

    def skaters(self) -> DataFrame:
        return self.read("skater_dfs")

    def goalies(self) -> DataFrame:
        return self.read("goalie_dfs")

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows whose key is not stored yet (one writer at a time).

        Only the seasons of ``rows``, a handful of numbers, are read back for that. The
        first append has nothing to compare with, so it computes ``rows`` just once.
        """
        schema, key = TABLES[name]
        columns = [c.split()[0] for c in schema.split(", ")]
        fresh = rows.select(*columns)
        if _exists(self.spark, self.path(name)):
            seasons = [r["season"] for r in rows.select("season").distinct().collect()]
            stored = self._rows(name).where(F.col("season").isin(seasons)).select(*key)
            fresh = fresh.join(stored, key, "left_anti")
        fresh.write.mode("append").partitionBy("season").parquet(self.path(name))

    def append_failures(self, failed: DataFrame) -> None:
        """Append failed games to the headerless CSV failure log."""
        failed.select("game_id", "season", "session").write.mode("append").csv(
            self.path("failure_log"))

    def failures(self) -> DataFrame:
        if not _exists(self.spark, self.path("failure_log")):
            return self.spark.createDataFrame([], FAILURES_SCHEMA)
        return self.spark.read.schema(FAILURES_SCHEMA).csv(self.path("failure_log"))

    def scores_for_form(self, rules: FormRules = FormRules()) -> ScoredLoad:
        """Stored games and scores, limited to the seasons that recent form may use."""
        first = season_of(rules.skater_since)
        earliest = min(first, rules.goalie_from_season)
        return ScoredLoad(self.games().where(F.col("season") >= earliest),
                          self.skaters().where(F.col("season") >= first),
                          self.goalies().where(F.col("season") >= rules.goalie_from_season))

    def query(self, sql: str = GAMES_NEWEST_FIRST) -> DataFrame:
        """Run SQL over the stored tables, visible as ``games``, ``skater_dfs``, ``goalie_dfs``.

        The names exist in a session of their own, so the caller's views of the same
        names stay as they are.
        """
        session = self.spark.newSession()
        for key, value in self.spark.conf.getAll.items():
            if session.conf.isModifiable(key):
                session.conf.set(key, value)
        store = HistoryStore(session, self.root)
        for name in TABLES:
            store.read(name).createOrReplaceTempView(name)
        return session.sql(sql)
