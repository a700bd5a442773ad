"""Salary files: newest snapshot per slate, cleaning, exclusions and name keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from icecap.functions import salary as fs

CLEAN_COLUMNS = ["slate_id", "id", "name", "roster_position", "salary", "team", "opp",
                 "c", "w", "d", "g", "util", "dk_pts"]


def latest_salary_snapshot(salary_files: DataFrame) -> DataFrame:
    """Rows of each slate's newest file; every file tied at that time is kept.

    The per-slate maximum is a tiny aggregate that AQE broadcasts back, so the
    salary rows themselves are never shuffled by slate.
    """
    newest = salary_files.groupBy("slate_id").agg(F.max("file_time").alias("file_time"))
    return salary_files.join(newest, ["slate_id", "file_time"], "left_semi")


def with_position_flags(df: DataFrame) -> DataFrame:
    return df.withColumns(fs.position_flags())


def with_matchup(df: DataFrame) -> DataFrame:
    return df.withColumns(fs.matchup())


def drop_excluded_ids(rows: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Remove rows whose (slate, id) is listed with a non-null id."""
    ids = exclusions.where(F.col("id").isNotNull()).select("slate_id", "id")
    return rows.join(ids, ["slate_id", "id"], "left_anti")


def drop_excluded_names(rows: DataFrame, exclusions: DataFrame, name: str = "name",
                        team: str = "team_abbrev") -> DataFrame:
    """Remove rows matching a null-id exclusion on exact name and team code."""
    named = (exclusions.where(F.col("id").isNull())
             .select("slate_id", F.col("player").alias(name), F.col("team").alias(team)))
    return rows.join(named, ["slate_id", name, team], "left_anti")


def drop_excluded_players(rows: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Remove rows excluded by id, or by name and team where the id is null."""
    return drop_excluded_names(drop_excluded_ids(rows, exclusions), exclusions)


def clean_salaries(salary_files: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Typed player rows of each slate's newest salary file, excluded ids removed."""
    snap = drop_excluded_ids(latest_salary_snapshot(salary_files), exclusions)
    flags = fs.position_flags()
    game = fs.matchup()
    return snap.select(
        "slate_id", "id", "name", "roster_position",
        F.col("salary").cast("int").alias("salary"),
        F.col("team_abbrev").alias("team"), game["opp"].alias("opp"),
        *[flags[k].alias(k) for k in ("c", "w", "d", "g", "util")],
        F.col("avg_points_per_game").alias("dk_pts"))


def full_name_keys(names: DataFrame, name: str = "name") -> DataFrame:
    key = fs.full_name_key(F.col(name))
    return names.withColumns(key)


def resolve_aliases(df: DataFrame, aliases: DataFrame, col: str = "player",
                    out: str = "resolved") -> DataFrame:
    """Add ``out``: the site spelling of ``col`` where the alias table lists one.

    Repeated alias rows count once; a spelling listed with several site
    spellings gives one row per spelling.
    """
    lookup = (aliases.select(F.col("player").alias("_alias_from"), "dk_name").distinct())
    joined = df.join(lookup, df[col] == lookup["_alias_from"], "left")
    return (joined.withColumn(out, F.coalesce(F.col("dk_name"), F.col(col)))
            .drop("_alias_from", "dk_name"))
