"""Declared schemas of the landed feed and contest tables, and a folder reader.

Each table is read with an explicit schema so that column pruning and filter
pushdown reach the Parquet scan and no type is guessed from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "plays": (
        "game_id BIGINT, event_index INT, session STRING, game_period INT, "
        "event_type STRING, event_team STRING, home_team STRING, home_goalie STRING, "
        "away_goalie STRING, event_player_1 STRING, event_player_2 STRING, "
        "event_player_3 STRING, game_strength_state STRING"
    ),
    "box_scores": (
        "player STRING, position STRING, game_id BIGINT, team STRING, opponent STRING, "
        "is_home INT, toi_all DOUBLE, toi_pp DOUBLE, g INT, a INT, s INT, bs INT"
    ),
    "schedule": (
        "game_id BIGINT, season INT, session STRING, game_datetime TIMESTAMP, "
        "est_time_convert STRING, est_date DATE"
    ),
    "game_info": (
        "game_id BIGINT, home_score INT, away_score INT, attendance INT, fetched_at TIMESTAMP"
    ),
    "slates": "slate_id BIGINT, slate_date DATE, contest STRING",
    "salary_files": (
        "file_name STRING, file_time TIMESTAMP, slate_id BIGINT, name_id STRING, name STRING, "
        "id BIGINT, roster_position STRING, salary DOUBLE, game_info STRING, "
        "team_abbrev STRING, avg_points_per_game DOUBLE"
    ),
    "exclusions": "slate_id BIGINT, id BIGINT, player STRING, team STRING",
    "name_aliases": "player STRING, dk_name STRING",
    "roster_pages": (
        "page_id BIGINT, slate_id BIGINT, source STRING, fetched_at TIMESTAMP, html STRING"
    ),
    "off_slate_teams": "slate_id BIGINT, team STRING",
}


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(path)


class FeedTables:
    """The landed tables of one folder, one ``<name>.parquet`` per table.

    Tables are read lazily and each accessor returns a fresh DataFrame, so a
    job only scans what it uses and the scan only reads the columns it needs.
    ``others`` holds tables that come from elsewhere, such as landed CSV files, by name.
    """

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet",
                 others: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.fmt = fmt
        self.others = others or {}

    def table(self, name: str) -> DataFrame:
        if name in self.others:
            return self.others[name]
        return read_table(self.spark, f"{self.folder}/{name}.{self.fmt}", name, self.fmt)

    def plays(self) -> DataFrame:
        return self.table("plays")

    def box_scores(self) -> DataFrame:
        return self.table("box_scores")

    def schedule(self) -> DataFrame:
        return self.table("schedule")

    def game_info(self) -> DataFrame:
        return self.table("game_info")

    def slates(self) -> DataFrame:
        return self.table("slates")

    def salary_files(self) -> DataFrame:
        return self.table("salary_files")

    def exclusions(self) -> DataFrame:
        return self.table("exclusions")

    def name_aliases(self) -> DataFrame:
        return self.table("name_aliases")

    def roster_pages(self) -> DataFrame:
        return self.table("roster_pages")

    def off_slate_teams(self) -> DataFrame:
        return self.table("off_slate_teams")
