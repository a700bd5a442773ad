"""Named jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the landed tables (``<name>.parquet``). Parameters that a
scheduled run would pass (the run date ``as_of``, a resume ``mark``) default to
"no bound", so a job over a folder covers all of its data. Jobs that store
results write under the session's shared checkpoint folder and return what
they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from icecap.operators import events as ev
from icecap.operators import games as gm
from icecap.operators import goalies as go
from icecap.operators import skaters as sk
from icecap.plans import ingest
from icecap.rules import DEFAULT_RULES
from icecap.session import scratch_path
from icecap.sources.feeds import FeedTables
from icecap.sources.history import HistoryStore
from icecap.functions.names import normalize_name


def _tables(spark: SparkSession, data_dir: str) -> FeedTables:
    return FeedTables(spark, data_dir)


# --- games -------------------------------------------------------------------

def games_with_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled games joined to their latest result row."""
    t = _tables(spark, data_dir)
    return gm.games_with_scores(t.schedule(), t.game_info())


def games_to_load(spark: SparkSession, data_dir: str, mark=None, as_of=None) -> DataFrame:
    """Regular-season games between the resume mark and the run date (exclusive)."""
    return gm.games_to_load(_tables(spark, data_dir).schedule(), mark, as_of)


def missing_games(spark: SparkSession, data_dir: str, mark=None, as_of=None) -> DataFrame:
    """Selected games without a result, appended to a headerless failure log."""
    t = _tables(spark, data_dir)
    failed = gm.missing_games(t.schedule(), t.game_info(), mark, as_of)
    store = HistoryStore(spark, scratch_path(spark, "failures"))
    store.append_failures(failed)
    return store.failures()


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume mark of a store holding every counted game of the folder."""
    load = ingest.score_load(_tables(spark, data_dir))
    return gm.high_water_mark(load.games, load.skaters)


# --- skaters -------------------------------------------------------------------

def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display spelling of every distinct raw box-score name."""
    raw = _tables(spark, data_dir).box_scores().select(F.col("player").alias("raw")).distinct()
    return raw.select("raw", normalize_name("raw").alias("player"))


def bonus_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return sk.bonus_flags(_tables(spark, data_dir).box_scores(), DEFAULT_RULES.skater)


def split_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return sk.split_by_role(_tables(spark, data_dir).box_scores())


def skater_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return sk.skater_points(_tables(spark, data_dir).box_scores(), DEFAULT_RULES.skater)


def shootout_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sk.shootout_goals(ev.scoring_events(_tables(spark, data_dir).plays()))


def shorthanded_points(spark: SparkSession, data_dir: str) -> DataFrame:
    events = ev.scoring_events(_tables(spark, data_dir).plays())
    return sk.shorthanded_points(events, DEFAULT_RULES.skater)


def attach_special_points(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    events = ev.scoring_events(t.plays())
    rows = sk.attach_special_points(sk.skater_rows(t.box_scores()), sk.shootout_goals(events),
                                    sk.shorthanded_points(events, DEFAULT_RULES.skater))
    return rows.select("player", "game_id", "team", "sog", "shp")


def score_skater_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skater scores of every counted game, written partitioned by season and read back."""
    t = _tables(spark, data_dir)
    scores = sk.score_skater_games(t.box_scores(), t.plays(), t.schedule(), t.game_info(),
                                   DEFAULT_RULES.skater)
    store = HistoryStore(spark, scratch_path(spark, "skaters"))
    store.append("skater_dfs", scores)
    return store.skaters().drop("season")


# --- goalies -------------------------------------------------------------------

def defending_goalie(spark: SparkSession, data_dir: str) -> DataFrame:
    return go.defending_goalie(ev.scoring_events(_tables(spark, data_dir).plays()))


def goalie_saves(spark: SparkSession, data_dir: str) -> DataFrame:
    events = ev.scoring_events(_tables(spark, data_dir).plays())
    return go.goalie_saves(go.defending_goalie(events), DEFAULT_RULES.goalie)


def game_end_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return go.game_end_state(ev.scoring_events(_tables(spark, data_dir).plays()))


def _goalie_context(t: FeedTables) -> DataFrame:
    events = ev.scoring_events(t.plays())
    saves = go.goalie_saves(go.defending_goalie(events), DEFAULT_RULES.goalie)
    return go.goalie_context(saves, sk.goalie_rows(t.box_scores()), go.game_end_state(events),
                             go.latest_results(t.game_info()))


def goalie_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return _goalie_context(_tables(spark, data_dir))


def _goalie_outcomes(t: FeedTables) -> DataFrame:
    events = ev.scoring_events(t.plays())
    saves = go.goalie_saves(go.defending_goalie(events), DEFAULT_RULES.goalie)
    results = gm.games_with_scores(t.schedule(), t.game_info())
    context = go.goalie_context(saves, sk.goalie_rows(t.box_scores()),
                                go.game_end_state(events), results)
    return go.goalie_outcomes(context), saves


def goalie_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _goalie_outcomes(_tables(spark, data_dir))[0]


def goalie_points(spark: SparkSession, data_dir: str) -> DataFrame:
    outcomes, saves = _goalie_outcomes(_tables(spark, data_dir))
    return go.goalie_points(outcomes, saves, DEFAULT_RULES.goalie)


def keep_loaded_games(spark: SparkSession, data_dir: str, mark=None, as_of=None) -> DataFrame:
    """Goalie points restricted to the counted games of one load window."""
    t = _tables(spark, data_dir)
    outcomes, saves = _goalie_outcomes(t)
    points = go.goalie_points(outcomes, saves, DEFAULT_RULES.goalie)
    window = gm.games_to_load(t.schedule(), mark, as_of)
    loaded = window.join(gm.latest_game_info(t.game_info()).select("game_id"), "game_id",
                         "left_semi")
    return points.join(loaded.select("game_id"), "game_id", "left_semi")


def score_goalie_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goalie scores of every counted game, written partitioned by season and read back."""
    t = _tables(spark, data_dir)
    scores = go.score_goalie_games(t.plays(), t.box_scores(), t.schedule(), t.game_info(),
                                   DEFAULT_RULES.goalie)
    store = HistoryStore(spark, scratch_path(spark, "goalies"))
    store.append("goalie_dfs", ingest.with_result_time(scores, t.game_info()))
    return store.goalies().drop("season", "fetched_at")


# --- storage and ingest ---------------------------------------------------------

def append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every counted game to a new store twice; the replay adds nothing."""
    t = _tables(spark, data_dir)
    store = HistoryStore(spark, scratch_path(spark, "history"))
    load = ingest.score_and_stage(t, scratch_path(spark, "stage"))
    ingest.append_history(store, load, t.game_info())
    ingest.append_history(store, load, t.game_info())
    return store.games().select("game_id", "season", "game_date")


def incremental_ingest(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Games appended by one ingest run into an empty store."""
    store = HistoryStore(spark, scratch_path(spark, "history"))
    return ingest.incremental_ingest(_tables(spark, data_dir), store, as_of)


def skater_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    from icecap.operators import quality
    load = ingest.score_load(_tables(spark, data_dir))
    return quality.skater_count_check(load.skaters, load.games, DEFAULT_RULES.players_per_team)


# --- salaries ------------------------------------------------------------------

def _slate(spark: SparkSession, data_dir: str):
    from icecap.plans.slate import SlateJob
    return SlateJob(_tables(spark, data_dir))


def latest_salary_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    from icecap.operators import salaries as sa
    return sa.latest_salary_snapshot(_tables(spark, data_dir).salary_files()).select(
        "slate_id", "file_name", "file_time", "id", "name", "salary")


def clean_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slate(spark, data_dir).salaries


def position_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    from icecap.operators import salaries as sa
    return sa.with_position_flags(_tables(spark, data_dir).salary_files()).select(
        "file_name", "id", "c", "w", "d", "g", "util")


def parse_matchup(spark: SparkSession, data_dir: str) -> DataFrame:
    from icecap.operators import salaries as sa
    return sa.with_matchup(_tables(spark, data_dir).salary_files()).select(
        "file_name", "id", "away", "home", "opp")


def drop_excluded_players(spark: SparkSession, data_dir: str) -> DataFrame:
    from icecap.operators import salaries as sa
    t = _tables(spark, data_dir)
    snap = sa.latest_salary_snapshot(t.salary_files())
    return sa.drop_excluded_players(snap, t.exclusions()).select(
        "slate_id", "file_name", "id", "name")


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    from icecap.operators import salaries as sa
    t = _tables(spark, data_dir)
    names = t.box_scores().select(normalize_name("player").alias("player")).distinct()
    return sa.resolve_aliases(names, t.name_aliases(), "player", "resolved").select(
        "player", "resolved")


def full_name_key(spark: SparkSession, data_dir: str) -> DataFrame:
    from icecap.operators import salaries as sa
    names = _tables(spark, data_dir).salary_files().select("name").distinct()
    return sa.full_name_keys(names)


def ambiguous_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    from icecap.operators import quality
    return quality.ambiguous_name_keys(_slate(spark, data_dir).salaries)


# --- pages and rosters -------------------------------------------------------------

def page_elements(spark: SparkSession, data_dir: str, selector: str = "p") -> DataFrame:
    """Text of the elements matching ``selector`` (default: paragraphs) of every page."""
    from icecap.sources.html import page_elements as extract
    return extract(_tables(spark, data_dir).roster_pages(), selector).select(
        "page_id", "ord", "text")


def page_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slate(spark, data_dir).page_dates


def choose_roster_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slate(spark, data_dir).sources


def classify_roster_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slate(spark, data_dir).lines.select("page_id", "ord", "team", "pos", "line",
                                                "players")


def explode_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slate(spark, data_dir).listed


def fill_down_team(spark: SparkSession, data_dir: str) -> DataFrame:
    from icecap.operators import rosters as ro
    return ro.fill_down_team(ro.primary_paragraphs(_slate(spark, data_dir).elements))


def number_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slate(spark, data_dir).lines.select("page_id", "ord", "line")


def incomplete_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    from icecap.operators import rosters as ro
    return ro.incomplete_rosters(_slate(spark, data_dir).lines)


def price_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slate(spark, data_dir).priced.select("slate_id", "player", "pos", "line", "id",
                                                 "salary", "team", "opp")


def short_name_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slate(spark, data_dir).page_keys.select("page_id", "ord", "first", "last7")


def match_by_name_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slate(spark, data_dir).matched.select("slate_id", "id", "name", "team", "pos",
                                                  "line")


def unmatched_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    from icecap.operators import rosters as ro
    job = _slate(spark, data_dir)
    return ro.unmatched_name_keys(job.fallback_keys, job.salaries)


def slate_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each slate's projected roster from its chosen page source, priced."""
    job = _slate(spark, data_dir)
    job.source_warnings()
    return job.roster.select("slate_id", "player", "id", "salary", "team", "pos", "line",
                             "source")


def off_slate_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slate(spark, data_dir).off_slate_players


def players_without_line(spark: SparkSession, data_dir: str) -> DataFrame:
    from icecap.operators import quality
    return quality.players_without_line(_slate(spark, data_dir).roster)


def unpriced_players(spark: SparkSession, data_dir: str) -> DataFrame:
    from icecap.operators import quality
    job = _slate(spark, data_dir)
    return quality.unpriced_players(job.priced, job.off_slate_players)


def roster_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    from icecap.operators import quality
    from icecap.operators import salaries as sa
    job = _slate(spark, data_dir)
    snap = sa.latest_salary_snapshot(job.t.salary_files())
    return quality.roster_count_check(job.roster, snap, job.off_slate_players)


def duplicate_players(spark: SparkSession, data_dir: str) -> DataFrame:
    from icecap.operators import quality
    return quality.duplicate_players(_slate(spark, data_dir).roster)


# --- form and pool -------------------------------------------------------------

def game_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slate(spark, data_dir).form.recency()


def skater_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slate(spark, data_dir).form_of(roles=("skater",)).skaters()


def goalie_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slate(spark, data_dir).form_of(roles=("goalie",)).goalies()


def combine_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slate(spark, data_dir).form.combined()


def keep_freshest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slate(spark, data_dir).freshest.select("slate_id", "id", "player", "last_game")


def one_row_per_player(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slate(spark, data_dir).pool.select("slate_id", "player", "id")


def player_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per slate and name: salary, flags, recent form and ``pred``."""
    return _slate(spark, data_dir).pool.select(
        "slate_id", "player", "id", "pos", "line", "salary", "team", "opp", "dk_pts",
        "c", "w", "d", "g", "util", "avg_fpts", "max_fpts", "sd_pct", "last_game", "pred",
        "source")


def blend_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slate(spark, data_dir).blended.select("slate_id", "id", "objective")


def players_without_history(spark: SparkSession, data_dir: str) -> DataFrame:
    from icecap.operators import quality
    return quality.players_without_history(_slate(spark, data_dir).pool)


# --- lineups -------------------------------------------------------------------

def lineup_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    from icecap.operators import lineups as lu
    job = _slate(spark, data_dir)
    return lu.lineup_candidates(job.skaters, job.goalies)


def best_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen skaters of every goalie of every slate."""
    return _slate(spark, data_dir).picks


def lineup_optimum(spark: SparkSession, data_dir: str) -> DataFrame:
    from icecap.operators import lineups as lu
    return lu.lineup_optimum(_slate(spark, data_dir).picks)


def assemble_lineup(spark: SparkSession, data_dir: str) -> DataFrame:
    from icecap.operators import lineups as lu
    job = _slate(spark, data_dir)
    return lu.assemble_lineup(job.picks, job.pool, job.goalies)


def stack_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slate(spark, data_dir).members.select("slate_id", "goalie_id", "id", "team",
                                                  "line", "stack")


def lineup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slate(spark, data_dir).summary


def skater_team_count(spark: SparkSession, data_dir: str) -> DataFrame:
    from icecap.operators import lineups as lu
    return lu.skater_team_count(_slate(spark, data_dir).members)


def nest_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    from icecap.operators import lineups as lu
    job = _slate(spark, data_dir)
    return lu.nest_lineups(job.members, job.summary, job.goalies)


def rank_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineups of every slate, ranked by prediction, ceiling and stack score."""
    job = _slate(spark, data_dir)
    job.source_warnings()
    return job.ranked


def top_lineup_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slate(spark, data_dir).top_sheet()


def stream_game_ingest(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Stored games after streaming the folder's result file into an empty store."""
    from icecap.streaming.game_stream import run_game_stream
    root = scratch_path(spark, "stream")
    store = HistoryStore(spark, f"{root}/store")
    run_game_stream(_tables(spark, data_dir), f"{data_dir.rstrip('/')}/game_info.parquet", store,
                    f"{root}/checkpoint", as_of)
    return store.games().select(*gm.GAME_COLUMNS)


def live_skater_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skater points from the folder's play-by-play alone, read as a stream."""
    from icecap.streaming import live_points as lp
    root = scratch_path(spark, "live")
    lp.run_live_points(spark, f"{data_dir.rstrip('/')}/plays.parquet", f"{root}/points", f"{root}/checkpoint")
    return lp.live_skater_points(spark, f"{root}/points")


# --- reports over the stored history ---------------------------------------------

def read_history(spark: SparkSession, data_dir: str, sql: str | None = None) -> DataFrame:
    """Store the folder's scored games and run SQL over them; by default, games newest first."""
    store = ingest.store_history(_tables(spark, data_dir), scratch_path(spark, "history"))
    return store.query(sql) if sql else store.query()


def _landed_slates(spark: SparkSession, data_dir: str):
    """The slate job over stored scores and over salaries and aliases landed as CSV files."""
    from icecap.plans.slate import SlateJob
    from icecap.sources import salary_files as sf
    tables = _tables(spark, data_dir)
    root = scratch_path(spark, "landed")
    sf.write_salary_csvs(tables.salary_files(), f"{root}/salaries")
    sf.write_aliases(tables.name_aliases(), f"{root}/aliases")
    landed = FeedTables(spark, data_dir, others={
        "salary_files": sf.latest_snapshot(spark, f"{root}/salaries", "*.csv"),
        "name_aliases": sf.read_aliases(spark, f"{root}/aliases")})
    store = ingest.store_history(tables, f"{root}/history")
    return SlateJob(landed, history=store.scores_for_form())


def _day_scores(job) -> DataFrame:
    from icecap.operators import accuracy as ac
    return ac.day_scores(job.history, job.t.slates(), job.t.name_aliases())


def lineup_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected and real points of the lineup chosen for every goalie of every slate."""
    from icecap.operators import accuracy as ac
    from icecap.operators import lineups as lu
    job = _landed_slates(spark, data_dir)
    members = lu.assemble_lineup(job.picks, job.pool, job.goalies)
    return ac.lineup_backtest(members, job.t.slates(), _day_scores(job))


def projection_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How close recent form, the site's average and their blend came to the real scores."""
    from icecap.operators import accuracy as ac
    job = _landed_slates(spark, data_dir)
    return ac.projection_accuracy(job.pool, job.t.slates(), _day_scores(job))


def _skater_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return sk.score_skater_games(t.box_scores(), t.plays(), t.schedule(), t.game_info(), DEFAULT_RULES.skater)


def points_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points each team concedes to centres, wings and defence, and how that compares."""
    from icecap.operators import teams
    return teams.points_allowed(_skater_scores(spark, data_dir))


def teammate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly the points of two teammates rise and fall together."""
    from icecap.operators import teams
    return teams.teammate_correlation(_skater_scores(spark, data_dir), DEFAULT_RULES.form.skater_games)


def suggest_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site spellings for feed names that neither salaries nor aliases list."""
    from icecap.operators import alias_suggestions as al
    t = _tables(spark, data_dir)
    return al.suggest_aliases(t.box_scores(), t.salary_files(), t.name_aliases())


def forecast_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned forecast of every skater game of the newest season."""
    from icecap.operators import outlook
    t = _tables(spark, data_dir)
    path = scratch_path(spark, "skater-scores")
    _skater_scores(spark, data_dir).write.parquet(path)
    return outlook.forecast_points(spark.read.parquet(path), gm.counted_games(t.schedule(), t.game_info()))


def lineup_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range of points that each goalie's best lineup may score."""
    from icecap.operators import lineups as lu
    from icecap.operators import outlook
    job = _slate(spark, data_dir)
    members = lu.assemble_lineup(job.picks, job.pool, job.goalies)
    rules = job.rules.form
    games = {"skater": rules.skater_games, "goalie": rules.goalie_games}
    return outlook.lineup_outlook(members, job.form_of(members).recency(max(games.values())), games)


def roster_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often listed players really play, by page source, role and line."""
    from icecap.operators import accuracy as ac
    job = _slate(spark, data_dir)
    return ac.roster_accuracy(job.pool, job.t.slates(), job.t.box_scores(), job.t.schedule(), job.t.name_aliases())


# --- checks of the feeds -----------------------------------------------------------

def compare_feeds(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Final scores, play-by-play and box scores against each other, side by side.

    Games with a disagreeing side are written to the table ``quarantine`` (by default a new
    one under the shared checkpoint folder).
    """
    from icecap.operators import feed_checks as fc
    t = _tables(spark, data_dir)
    path = scratch_path(spark, "compared-feeds")
    fc.compare_feeds(t.box_scores(), t.plays(), t.schedule(), t.game_info()).write.parquet(path)
    compared = spark.read.parquet(path)
    fc.disagreeing_games(compared).write.parquet(quarantine or scratch_path(spark, "quarantined-games"))
    return compared


def find_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that several players share, with their teams and site ids."""
    from icecap.operators import feed_checks as fc
    t = _tables(spark, data_dir)
    return fc.find_namesakes(t.box_scores(), t.schedule(), t.salary_files(), t.name_aliases())
