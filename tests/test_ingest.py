"""Incremental ingest and the file stream over the smallest landed folder."""

import datetime as dt

from pyspark.sql import functions as F

from icecap.plans import ingest
from icecap.session import scratch_path
from icecap.sources.feeds import FeedTables
from icecap.sources.history import HistoryStore
from icecap.streaming.game_stream import run_game_stream


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_split_loads_equal_one_load_and_replay_adds_nothing(spark, data_root):
    tables = FeedTables(spark, str(data_root / "sf0.001"))
    full = HistoryStore(spark, scratch_path(spark, "full"))
    ingest.incremental_ingest(tables, full)
    split = HistoryStore(spark, scratch_path(spark, "split"))
    dates = sorted(r.est_date for r in tables.schedule().where("session = 'R'")
                   .select("est_date").distinct().collect())
    middle = dates[len(dates) // 2]
    first = ingest.incremental_ingest(tables, split, as_of=middle)
    assert first.where(F.col("game_date") >= F.lit(middle)).count() == 0
    ingest.incremental_ingest(tables, split)
    replay = ingest.incremental_ingest(tables, split)
    assert replay.count() == 0
    for name, key in (("games", ["game_id"]), ("skater_dfs", ["player", "team", "game_id"]),
                      ("goalie_dfs", ["game_id", "player"])):
        a, b = full.read(name), split.read(name)
        assert _rows(a, a.columns) == _rows(b, a.columns)
        assert b.count() == b.select(*key).distinct().count()


def test_late_result_is_loaded_by_a_later_run(spark, data_root):
    tables = FeedTables(spark, str(data_root / "sf0.001"))
    info = tables.game_info()
    late = (tables.schedule().where("session = 'R'").join(info, "game_id", "left_semi")
            .orderBy("est_date", "game_id").first().game_id)
    store = HistoryStore(spark, scratch_path(spark, "late"))
    ingest.incremental_ingest(tables, store, game_info=info.where(F.col("game_id") != late))
    assert store.games().where(F.col("game_id") == late).count() == 0
    assert store.failures().where(F.col("game_id") == late).count() == 1
    added = ingest.incremental_ingest(tables, store)
    assert [r.game_id for r in added.collect()] == [late]
    assert store.skaters().where(F.col("game_id") == late).count() > 0


def test_stream_picks_up_late_and_revised_results_and_restarts(spark, data_root, tmp_dir):
    tables = FeedTables(spark, str(data_root / "sf0.001"))
    info = tables.game_info()
    landing = f"{tmp_dir}/landing"
    cutoff = dt.datetime(2023, 1, 1)
    early = info.where(F.col("fetched_at") < cutoff)
    early.write.parquet(f"{landing}/part=1")
    store = HistoryStore(spark, f"{tmp_dir}/store")
    checkpoint = f"{tmp_dir}/checkpoint"
    run_game_stream(tables, landing, store, checkpoint)
    stored = store.games().count()
    # Made up for the test: the home side's score of some stored games is revised later.
    revised = (store.games().orderBy("game_id").limit(3).select(
        "game_id", (F.col("away_score") + 3).alias("home_score"), "away_score", F.lit(1).alias("attendance"),
        F.lit(dt.datetime(2030, 1, 1)).alias("fetched_at")))
    late = info.where(F.col("fetched_at") >= cutoff).unionByName(revised)
    late.write.parquet(f"{landing}/part=2")
    run_game_stream(tables, landing, store, checkpoint)
    run_game_stream(tables, landing, store, checkpoint)
    expected = ingest.score_load(tables, game_info=spark.read.parquet(landing).drop("part"))
    got = store.games()
    assert 0 < stored < got.count()
    assert got.where("attendance = 1").count() == 3
    for mine, true in ((got, expected.games), (store.goalies(), expected.goalies), (store.skaters(), expected.skaters)):
        assert _rows(mine, true.columns) == _rows(true, true.columns)


def test_stream_reads_a_single_file_and_a_folder_alike(spark, data_root, tmp_dir):
    tables = FeedTables(spark, str(data_root / "sf0.001"))
    tables.game_info().repartition(3).write.parquet(f"{tmp_dir}/folder/game_info.parquet")
    found = []
    for name, path in (("file", data_root / "sf0.001"), ("folder", f"{tmp_dir}/folder")):
        store = HistoryStore(spark, f"{tmp_dir}/{name}-store")
        run_game_stream(tables, f"{path}/game_info.parquet", store, f"{tmp_dir}/{name}-checkpoint")
        found.append(_rows(store.games(), ["game_id", "home_score", "attendance"]))
    assert found[0] == found[1] and found[0]
    counted = store.query("select count(*) n from games join goalie_dfs using (game_id)").first().n
    assert counted == store.goalies().count()
