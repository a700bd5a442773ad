"""Ingest driven by results landing as files.

Result rows (``game_info``) are read as a file stream. Each micro-batch scores
the regular-season games whose results it carries - plays and box scores are
already landed - and appends games, skater and goalie scores to the store. The
checkpoint records which files were read, so a restart reads no file twice;
the store's key anti-joins make a replayed batch append nothing. A result that
lands late is simply picked up by a later trigger, and a revised result replaces
the stored one together with the goalie scores that depend on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from icecap.operators.games import games_to_load, latest_game_info
from icecap.plans.ingest import append_history, score_and_stage
from icecap.rules import DEFAULT_RULES, Rules
from icecap.session import scratch_path
from icecap.sources.feeds import SCHEMAS, FeedTables
from icecap.sources.history import HistoryStore


def ingest_batch(tables: FeedTables, store: HistoryStore, info: DataFrame, as_of=None,
                 rules: Rules = DEFAULT_RULES) -> None:
    """Score and append the games whose result rows in ``info`` are new or newer than stored."""
    spark = tables.spark
    games = (games_to_load(tables.schedule(), None, as_of)
             .join(latest_game_info(info).select("game_id", "fetched_at"), "game_id")
             .join(store.games().select("game_id", F.col("fetched_at").alias("stored_at")), "game_id", "left")
             .where(F.col("stored_at").isNull() | (F.col("fetched_at") > F.col("stored_at")))
             .drop("fetched_at", "stored_at"))
    staging = scratch_path(spark, "stream-batch")
    games.write.parquet(f"{staging}/candidates")
    games = spark.read.parquet(f"{staging}/candidates")
    load = score_and_stage(tables, staging, games, rules, game_info=info)
    append_history(store, load, info)


def landed_stream(spark: SparkSession, path: str, table: str, fmt: str = "parquet",
                  files_per_batch: int | None = None) -> DataFrame:
    """A landed table as a file stream; ``path`` is a folder or one file."""
    reader = spark.readStream.schema(SCHEMAS[table]).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(jpath).isFile():  # a stream starts from a folder
        return reader.option("pathGlobFilter", jpath.getName()).load(jpath.getParent().toString())
    return reader.load(path)


def run_game_stream(tables: FeedTables, game_info_path: str, store: HistoryStore,
                    checkpoint: str, as_of=None, rules: Rules = DEFAULT_RULES,
                    fmt: str = "parquet") -> None:
    """Process every result file of ``game_info_path``, a folder or one file, not yet seen, then stop."""
    stream = landed_stream(tables.spark, game_info_path, "game_info", fmt)

    def each(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(tables, store, batch, as_of, rules)

    query = (stream.writeStream.foreachBatch(each)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
