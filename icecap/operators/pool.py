"""Slate rosters and the player pool that lineups are chosen from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

ROSTER_COLUMNS = ["slate_id", "player", "id", "salary", "team", "opp", "pos", "line", "ord",
                  "c", "w", "d", "g", "util", "dk_pts", "source"]


def slate_roster(priced: DataFrame, matched: DataFrame, off_slate: DataFrame) -> DataFrame:
    """Union of priced primary rows and key-matched fallback rows.

    Primary rows of teams listed as off-slate (by page heading) are left out.
    ``priced`` and ``matched`` must already be restricted to the slates whose
    roster comes from that source.
    """
    off = off_slate.select("slate_id", F.col("team").alias("page_team")).distinct()
    primary = (priced.join(off, ["slate_id", "page_team"], "left_anti")
               .withColumn("source", F.lit("primary")).select(*ROSTER_COLUMNS))
    fallback = (matched.withColumnRenamed("name", "player")
                .withColumn("source", F.lit("fallback")).select(*ROSTER_COLUMNS))
    return primary.unionByName(fallback)


def keep_freshest_history(roster: DataFrame, form: DataFrame) -> DataFrame:
    """Roster rows with their form; per slate and site id only the freshest history stays.

    When several history names resolve to one id, rows whose last game is older
    than the id's newest are dropped; an id without any history keeps its rows.
    Rows without an id are kept as they are.
    """
    joined = roster.join(form, ["slate_id", "player"], "left")
    newest = F.max("last_game").over(Window.partitionBy("slate_id", "id"))
    keep = F.col("id").isNull() | F.col("last_game").eqNullSafe(F.col("_newest"))
    return joined.withColumn("_newest", newest).where(keep).drop("_newest")


def one_row_per_player(rows: DataFrame) -> DataFrame:
    """First priced row per slate and name, by page order then id."""
    order = Window.partitionBy("slate_id", "player").orderBy(
        F.col("ord").asc_nulls_last(), F.col("id").asc(), F.col("last_game").desc_nulls_last(),
        F.col("avg_fpts").desc_nulls_last(), F.col("max_fpts").desc_nulls_last(),
        F.col("sd_pct").asc_nulls_last(), F.col("salary").asc_nulls_last())
    return (rows.where(F.col("id").isNotNull())
            .withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") == 1).drop("_rn"))


def player_pool(roster: DataFrame, form: DataFrame) -> DataFrame:
    """One row per slate and name with salary, flags, form and ``pred`` = recent average."""
    return (one_row_per_player(keep_freshest_history(roster, form))
            .withColumn("pred", F.col("avg_fpts")))


def blend_projection(pool: DataFrame) -> DataFrame:
    """Skaters with ``objective`` = mean of recent and site averages; one row per site id."""
    skaters = pool.where(~F.col("g") & F.col("avg_fpts").isNotNull() & F.col("dk_pts").isNotNull())
    first = Window.partitionBy("slate_id", "id").orderBy(
        F.col("ord").asc_nulls_last(), F.col("player"))
    return (skaters.withColumn("objective", (F.col("avg_fpts") + F.col("dk_pts")) / 2)
            .withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") == 1)
            .drop("_rn"))
