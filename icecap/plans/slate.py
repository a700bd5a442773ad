"""The slate job: salary files and lineup pages to ranked lineups, for all slates at once.

Stages (each a DataFrame, nothing collected):

1. cleaned salaries - newest file per slate, typed, flagged, excluded ids removed;
2. page elements - every stored page parsed once on the executors;
3. roster source per slate - primary page if dated on the slate date, else
   fallback, else none;
4. slate roster - priced primary lines, or fallback names matched by key;
5. recent form - scored history before each slate (see ``operators.form``);
6. player pool - one row per slate and name with form and site average;
7. lineups - exact best skaters per goalie, summaries and ranks.
"""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame, functions as F

from icecap.operators import form as fm
from icecap.operators import lineups as lu
from icecap.operators import pool as pl
from icecap.operators import rosters as ro
from icecap.operators import salaries as sa
from icecap.plans.ingest import ScoredLoad, score_and_stage, score_role
from icecap.rules import DEFAULT_RULES, Rules
from icecap.session import scratch_path
from icecap.sources.feeds import FeedTables

log = logging.getLogger(__name__)


class SlateJob:
    """All slate-side stages over one folder of tables.

    ``history`` is the scored history to take form from (for example
    ``HistoryStore.scores_for_form``); by default every counted game of the same folder is scored
    once and staged. The player pool is staged too: both are written under the
    shared checkpoint folder and read back, which cuts the lineage (a lost
    executor recomputes from the staged files) and keeps each stage's plan small.
    """

    def __init__(self, tables: FeedTables, rules: Rules = DEFAULT_RULES,
                 history: ScoredLoad | None = None):
        self.t = tables
        self.rules = rules
        self._history = history

    # --- salaries -------------------------------------------------------------
    @cached_property
    def salaries(self) -> DataFrame:
        return sa.clean_salaries(self.t.salary_files(), self.t.exclusions())

    # --- pages and rosters ----------------------------------------------------
    @cached_property
    def elements(self) -> DataFrame:
        """Every page parsed once, staged: dates, lines and name keys all read it."""
        path = scratch_path(self.t.spark, "elements")
        ro.parsed_pages(self.t.roster_pages()).write.parquet(path)
        return self.t.spark.read.parquet(path)

    @cached_property
    def page_dates(self) -> DataFrame:
        return ro.page_dates(self.t.roster_pages(), self.elements)

    @cached_property
    def sources(self) -> DataFrame:
        return ro.choose_roster_source(self.page_dates, self.t.slates())

    @cached_property
    def chosen_pages(self) -> DataFrame:
        return ro.chosen_pages(self.page_dates, self.sources, self.t.slates())

    @cached_property
    def lines(self) -> DataFrame:
        return ro.classify_roster_lines(ro.primary_paragraphs(self.elements))

    @cached_property
    def listed(self) -> DataFrame:
        return ro.explode_roster(self.lines)

    @cached_property
    def priced(self) -> DataFrame:
        """Listed players of primary-source slates, priced by resolved name."""
        pages = self.chosen_pages.where(F.col("source") == "primary").select("page_id")
        listed = self.listed.join(pages, "page_id", "left_semi")
        return ro.price_roster(listed, self.salaries, self.t.name_aliases())

    @cached_property
    def page_keys(self) -> DataFrame:
        return ro.short_name_keys(self.elements)

    @cached_property
    def fallback_keys(self) -> DataFrame:
        pages = self.chosen_pages.where(F.col("source") == "fallback").select("page_id")
        return self.page_keys.join(pages, "page_id", "left_semi")

    @cached_property
    def matched(self) -> DataFrame:
        return ro.match_by_name_key(self.fallback_keys, self.salaries)

    @cached_property
    def off_slate_players(self) -> DataFrame:
        """Listed players of teams outside the contest, for slates that use the primary page."""
        off = self.t.off_slate_teams().select("slate_id", "team").distinct()
        primary = self.sources.where(F.col("source") == "primary").select("slate_id")
        rows = (self.listed.join(off, ["slate_id", "team"], "inner")
                .join(primary, "slate_id", "left_semi"))
        resolved = sa.resolve_aliases(rows, self.t.name_aliases(), "player", "player")
        return resolved.select("slate_id", "player", "team")

    @cached_property
    def roster(self) -> DataFrame:
        """Rosters of all slates, staged: the form and the pool both start from them."""
        path = scratch_path(self.t.spark, "roster")
        pl.slate_roster(self.priced, self.matched, self.t.off_slate_teams()).write.parquet(path)
        return self.t.spark.read.parquet(path)

    # --- form -----------------------------------------------------------------
    @cached_property
    def history(self) -> ScoredLoad:
        if self._history is not None:
            return self._history
        return score_and_stage(self.t, scratch_path(self.t.spark, "scores"), rules=self.rules)

    @cached_property
    def form(self) -> fm.FormTables:
        """Form of every player before every slate."""
        return self.form_of()

    def form_of(self, players: DataFrame | None = None,
                roles: tuple[str, ...] = ("skater", "goalie")) -> fm.FormTables:
        """Form of some players (slate_id, player) or roles only."""
        if len(roles) == 1 and self._history is None:
            h = score_role(self.t, scratch_path(self.t.spark, "scores"), roles[0], self.rules)
        else:
            h = self.history
        return fm.FormTables(h.skaters, h.goalies, h.games, self.t.slates(),
                             self.t.name_aliases(), self.rules.form, players, roles)

    # --- pool -----------------------------------------------------------------
    @cached_property
    def freshest(self) -> DataFrame:
        return pl.keep_freshest_history(self.roster, self.form_of(self.roster).combined())

    @cached_property
    def pool(self) -> DataFrame:
        pool = pl.one_row_per_player(self.freshest).withColumn("pred", F.col("avg_fpts"))
        path = scratch_path(self.t.spark, "pool")
        pool.write.parquet(path)
        return self.t.spark.read.parquet(path)

    @cached_property
    def blended(self) -> DataFrame:
        return pl.blend_projection(self.pool)

    # --- lineups --------------------------------------------------------------
    @cached_property
    def goalies(self) -> DataFrame:
        return lu.goalies_of(self.pool)

    @cached_property
    def skaters(self) -> DataFrame:
        return lu.lineup_skaters(self.blended, self.t.exclusions())

    @cached_property
    def picks(self) -> DataFrame:
        """Chosen skaters per goalie, solved once and staged for the later stages."""
        picks = lu.solve_lineups(self.skaters, self.goalies, self.rules.lineup)
        path = scratch_path(self.t.spark, "picks")
        picks.write.parquet(path)
        return self.t.spark.read.parquet(path)

    @cached_property
    def members(self) -> DataFrame:
        return lu.stack_sizes(lu.assemble_lineup(self.picks, self.pool, self.goalies))

    @cached_property
    def summary(self) -> DataFrame:
        return lu.lineup_summary(self.members)

    @cached_property
    def ranked(self) -> DataFrame:
        return lu.rank_lineups(lu.nest_lineups(self.members, self.summary, self.goalies))

    def top_sheet(self) -> DataFrame:
        return lu.top_lineup_sheet(self.ranked, self.members)

    # --- checks ---------------------------------------------------------------
    def source_warnings(self, strict: bool = False) -> dict:
        """Count slates on the fallback source and slates stale in both; warn or raise.

        Only a one-row aggregate reaches the driver.
        """
        row = self.sources.agg(
            F.count_if(F.col("source") == "fallback").alias("fallback"),
            F.count_if(F.col("source") == "none").alias("none")).first()
        counts = {"fallback": row["fallback"], "none": row["none"]}
        if counts["fallback"]:
            log.warning("%d slate(s) use the fallback lineup page", counts["fallback"])
        if counts["none"]:
            message = f"{counts['none']} slate(s) have no lineup page dated on the slate date"
            if strict:
                raise RuntimeError(message)
            log.warning(message)
        return counts
