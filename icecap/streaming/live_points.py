"""Skater points while games run, from play-by-play files as they land.

Each batch appends its events to a table and counts the games it brought events of anew from
there, so an event repeated in a later file adds nothing, and memory doesn't grow with the events
counted. The checkpoint lets a restart go on where the last run stopped. Each batch appends the
totals of its games; a reader takes each player's latest totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from icecap.functions.names import normalize_name
from icecap.functions.scoring import skater_fpts
from icecap.rules import SkaterRules
from icecap.streaming.game_stream import landed_stream

COUNTS = ["g", "a", "s", "bs", "sog", "shp"]
EVENTS_SCHEMA = ("game_id BIGINT, event_index INT, event_type STRING, game_period INT, game_strength_state STRING, "
                 "event_player_1 STRING, event_player_2 STRING, event_player_3 STRING, batch BIGINT")


def credits(events: DataFrame, rules: SkaterRules = SkaterRules()) -> DataFrame:
    """One row per event and credited player (``raw``, the feed name) with what it adds to each count."""
    goal, shot, block = (F.col("event_type") == t for t in ("GOAL", "SHOT", "BLOCK"))
    shootout = F.col("game_period") == 5
    short = goal & F.col("game_strength_state").isin(*rules.shorthanded_states)

    def credit(player: str, **added) -> Column:
        return F.struct(F.col(player).alias("raw"), *[
            F.coalesce(added.get(c, F.lit(False)), F.lit(False)).cast("int").alias(c) for c in COUNTS])

    each = F.array(
        credit("event_player_1", g=goal & ~shootout, s=(goal | shot) & ~shootout, sog=goal & shootout, shp=short),
        credit("event_player_2", a=goal & ~shootout, bs=block & ~shootout, shp=short),
        credit("event_player_3", a=goal & ~shootout, shp=short))
    rows = events.select("game_id", F.explode(each).alias("c")).select("game_id", "c.*")
    return rows.where(F.col("raw").isNotNull() & (sum(F.col(c) for c in COUNTS) > 0))


def live_events(plays: DataFrame) -> DataFrame:
    """The regular-season events that points are given for."""
    return plays.where((F.col("session") == "R") & F.col("event_type").isin("GOAL", "SHOT", "BLOCK"))


def live_totals(events: DataFrame, rules: SkaterRules = SkaterRules()) -> DataFrame:
    """Counts per game and player, each event counted once.

    Games are small and whole in one task, so repeats and totals need a single shuffle.
    """
    unique = events.repartition("game_id").dropDuplicates(["game_id", "event_index"])
    totals = [F.sum(c).cast("int").alias(c) for c in COUNTS]
    named = credits(unique, rules).groupBy("game_id", "raw").agg(*totals)  # so a name is spelled once a game
    return named.groupBy("game_id", normalize_name("raw").alias("player")).agg(*totals)


def run_live_points(spark: SparkSession, plays_path: str, output: str, checkpoint: str,
                    rules: SkaterRules = SkaterRules(), files_per_batch: int | None = None) -> None:
    """Count every file of plays not seen yet into ``output``, then stop."""
    plays = landed_stream(spark, plays_path, "plays", files_per_batch=files_per_batch)

    def count(landed: DataFrame, batch_id: int) -> None:
        batch = F.lit(batch_id).cast("long").alias("batch")
        columns = [c.split()[0] for c in EVENTS_SCHEMA.split(", ")][:-1]
        landed.select(*columns, batch).write.mode("append").parquet(f"{output}/events")
        events = landed.sparkSession.read.schema(EVENTS_SCHEMA).parquet(f"{output}/events")
        if batch_id > 0:
            games = events.where(F.col("batch") == batch_id).select("game_id").distinct()
            events = events.join(games, "game_id", "left_semi")
        live_totals(events, rules).select("*", batch).write.mode("append").parquet(f"{output}/totals")

    query = (live_events(plays).writeStream.foreachBatch(count)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def live_skater_points(spark: SparkSession, output: str, rules: SkaterRules = SkaterRules()) -> DataFrame:
    """Latest counts and points of every game and player; a batch written twice changes nothing."""
    schema = "game_id long, player string, " + ", ".join(f"{c} int" for c in COUNTS) + ", batch long"
    latest = (spark.read.schema(schema).parquet(f"{output}/totals").groupBy("game_id", "player")
              .agg(F.max_by(F.struct(*COUNTS), "batch").alias("c")).select("game_id", "player", "c.*"))
    return latest.withColumn("fpts", skater_fpts(rules, F.col("sog"), F.col("shp")))
