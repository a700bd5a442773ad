"""Live skater points from made-up plays: files in any order, repeats and restarts."""

from pathlib import Path

from icecap.sources.feeds import SCHEMAS
from icecap.streaming.live_points import live_skater_points, run_live_points


def play(index, kind, *players, period=1, strength="5v5", session="R"):
    players = [*players, None, None, None][:3]
    return (1, index, session, period, kind, "OTT", "OTT", None, None, *players, strength)


PLAYS = [play(1, "GOAL", "AL.AMES", "BO.BAY", "CY.COLE"), play(2, "GOAL", "AL.AMES", "BO.BAY", strength="4v5"),
         play(3, "SHOT", "AL.AMES", "GUS.GRAY"), play(4, "BLOCK", "AL.AMES", "DI.DUNN"), play(5, "GOAL", "BO.BAY", period=5),
         play(6, "SHOT", "ED.ENG", period=5), play(7, "HIT", "ED.ENG", "AL.AMES"), play(8, "GOAL", "AL.AMES", session="PR"),
         play(9, "SHOT", None)]
# g, a, s, bs, sog, shp, fpts; Al Ames: 2 * 8.5 + 3 * 1.5 + 2
EXPECTED = {"Al Ames": (2, 0, 3, 0, 0, 1, 23.5), "Bo Bay": (0, 2, 0, 0, 1, 1, 13.5), "Cy Cole": (0, 1, 0, 0, 0, 0, 5.0),
            "Di Dunn": (0, 0, 0, 1, 0, 0, 1.3)}


def test_events_count_once_over_files_and_restarts(spark, tmp_dir):
    def land(rows):
        spark.createDataFrame(rows, SCHEMAS["plays"]).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/plays")

    def run():
        run_live_points(spark, f"{tmp_dir}/plays", f"{tmp_dir}/points", f"{tmp_dir}/checkpoint", files_per_batch=1)
        return {r.player: tuple(r)[2:] for r in live_skater_points(spark, f"{tmp_dir}/points").collect()}

    land(PLAYS[4:])
    land(PLAYS[2:5])
    first = run()
    assert first["Al Ames"] == (0, 0, 1, 0, 0, 0, 1.5)
    land(PLAYS[:4] + PLAYS[:1])
    assert run() == EXPECTED
    assert run() == EXPECTED
    # Counted events lie in files; no memory is kept for each of them.
    assert not [f for f in Path(f"{tmp_dir}/checkpoint").rglob("*.delta")]
