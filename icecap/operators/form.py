"""Recent form: each player's last N regular-season games before each slate.

A naive plan joins every slate to every earlier game (slates x history rows)
and ranks inside each (slate, player). Here the window statistics are computed
once per player and game instead - a trailing frame over the player's own
games - and each slate then picks, per player, the newest game before its
date. That pick is an as-of join, made an equi-join by bucketing dates into
fixed-width bins: a game row is valid from the day after it up to the player's
next game, and is emitted once per bin of that span. Work grows with history
plus output, not with their product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from icecap.operators.salaries import resolve_aliases
from icecap.rules import FormRules
from icecap.session import scratch_path

FORM_COLUMNS = ["slate_id", "player", "n", "avg_fpts", "max_fpts", "sd_pct", "last_game"]


def score_history(skaters: DataFrame, goalies: DataFrame, games: DataFrame,
                  rules: FormRules = FormRules()) -> DataFrame:
    """Regular-season scores that count toward form: (player, role, game_id, game_date, fpts).

    Skaters from ``skater_since``, goalies from season ``goalie_from_season``.
    """
    g = games.select("game_id", "game_date", "season", "session")
    sk = (skaters.select("player", "game_id", "fpts").join(g, "game_id", "inner")
          .where((F.col("session") == "R") & (F.col("game_date") >= F.lit(rules.skater_since)))
          .select("player", F.lit("skater").alias("role"), "game_id", "game_date", "fpts"))
    go = (goalies.select("player", "game_id", "fpts").join(g, "game_id", "inner")
          .where((F.col("session") == "R") & (F.col("season") >= rules.goalie_from_season))
          .select("player", F.lit("goalie").alias("role"), "game_id", "game_date", "fpts"))
    return sk.unionByName(go)


def resolve_history(history: DataFrame, aliases: DataFrame) -> DataFrame:
    """History with each name swapped for its site spelling where one is listed."""
    return resolve_aliases(history, aliases, "player", "player")


ORDER = ["player", "role", "game_date", "game_id", "fpts"]


def number_games(history: DataFrame, path: str, order: list[str] = ORDER) -> DataFrame:
    """History with k: each row's place among its player-role's games, oldest first.

    No task holds a whole player: rows are range-partitioned on ``order`` (player, role,
    game_date, game_id, fpts), so a player with very many rows spans several
    partitions. Each row gets its partition and an id increasing within it;
    they are staged under ``path`` so a recomputed task sees the same ids.
    Per partition and player only a count is kept; prefix sums of those counts
    over partitions (at most one row per partition and player) give each
    partition's offset, and k = offset + position within the partition.
    """
    spark = history.sparkSession
    ranged = (history.repartitionByRange(*order).sortWithinPartitions(*order)
              .select("*", F.spark_partition_id().alias("_part"),
                      F.monotonically_increasing_id().alias("_seq")))
    ranged.write.parquet(path)
    ranged = spark.read.parquet(path)
    spans = ranged.groupBy("_part", "player", "role").agg(
        F.count(F.lit(1)).alias("_count"), F.min("_seq").alias("_first"))
    earlier = (Window.partitionBy("player", "role").orderBy("_part")
               .rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.select(F.col("_part").alias("_sp"), F.col("player").alias("_splayer"),
                         F.col("role").alias("_srole"), "_first",
                         F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_offset"))
    on = ((F.col("_part") == F.col("_sp")) & F.col("player").eqNullSafe(F.col("_splayer"))
          & (F.col("role") == F.col("_srole")))
    k = F.col("_offset") + F.col("_seq") - F.col("_first") + 1
    cols = [c for c in history.columns]
    return ranged.join(spans, on, "inner").select(*cols, k.alias("k"))


#: Games of one window block, in frames of N games: few rows are then needed by two blocks.
BLOCK_FRAMES = 8


def rolling_form(history: DataFrame, games_by_role: dict[str, int],
                 path: str | None = None, order: list[str] = ORDER) -> DataFrame:
    """Per player, role and game: trailing statistics over the last N games.

    Adds k (1 for the player's oldest game), n (games in the frame), avg_fpts
    (null if a score in the frame is null), max_fpts (likewise for skaters), sd_pct
    (sample SD / mean, null for a zero mean) and next_date (date of the player's next game).

    The window runs per block of 8N consecutive games of a player-role, not
    per player: a block's last N - 1 rows also go to the following block (as the
    games before it) and its first row to the block before (as its next
    game). A window partition holds at most 9N rows however many games
    one name has, and the frame sums in the same order as a per-player window.
    ``path`` is where the numbering is staged (by default a fresh folder
    under the checkpoint root).
    """
    spark = history.sparkSession
    rows = history.where(F.col("role").isin(*games_by_role))
    numbered = number_games(rows, path or scratch_path(spark, "form"), order)
    parts = []
    for role, n_games in games_by_role.items():
        size = BLOCK_FRAMES * n_games
        block, place = F.floor((F.col("k") - 1) / size), (F.col("k") - 1) % size
        targets = (F.when(place == 0, F.array(block, block - 1))
                   .when(place > size - n_games, F.array(block, block + 1)).otherwise(F.array(block)))
        spread = numbered.where(F.col("role") == role).select(
            *history.columns, "k", block.alias("_own"), F.explode(targets).alias("_block"))
        in_block = Window.partitionBy("player", "role", "_block").orderBy("k")
        frame = in_block.rowsBetween(-(n_games - 1), Window.currentRow)
        complete = F.count("fpts").over(frame) == F.count(F.lit(1)).over(frame)
        avg = F.when(complete, F.avg("fpts").over(frame))
        highest = F.max("fpts").over(frame)
        parts.append(spread.select(
            *history.columns, "k", "_own", "_block",
            F.count(F.lit(1)).over(frame).alias("n"),
            avg.alias("avg_fpts"),
            (F.when(complete, highest) if role == "skater" else highest).alias("max_fpts"),
            F.try_divide(F.stddev_samp("fpts").over(frame), avg).alias("sd_pct"),
            F.lead("game_date").over(in_block).alias("next_date"),
        ).where(F.col("_own") == F.col("_block")).drop("_own", "_block"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def as_of_slates(rolling: DataFrame, slates: DataFrame, bin_days: int = 7,
                 players: DataFrame | None = None) -> DataFrame:
    """For each slate and player-role: the newest game strictly before the slate date.

    Returns the rolling row of that game with slate_id and slate_date added.
    ``players`` (slate_id, player) restricts each slate to its own players; the
    join then runs on player and week, and the output is no larger than they are.
    """
    last_slate = slates.select(F.max("slate_date")).scalar()
    lo = F.date_add("game_date", 1)
    hi = F.coalesce(F.col("next_date"), last_slate)
    lo_bin = F.floor(F.unix_date(lo) / bin_days)
    hi_bin = F.floor(F.unix_date(hi) / bin_days)
    bins = F.when(hi >= lo, F.sequence(lo_bin, hi_bin)).otherwise(F.array().cast("array<bigint>"))
    spans = rolling.select("*", F.explode(bins).alias("bin"))
    slate_bins = slates.select("slate_id", "slate_date",
                               F.floor(F.unix_date("slate_date") / bin_days).alias("bin"))
    keys = ["bin"]
    if players is not None:
        keys.append("player")
        slate_bins = slate_bins.join(players.select("slate_id", "player").distinct(), "slate_id")
    joined = spans.join(slate_bins, keys, "inner").where(
        (F.col("slate_date") > F.col("game_date"))
        & (F.col("next_date").isNull() | (F.col("slate_date") <= F.col("next_date"))))
    return joined.drop("bin")


def recent_form(as_of: DataFrame, role: str, n_games: int) -> DataFrame:
    """Form rows of one role for players with at least ``n_games`` games before the slate."""
    return (as_of.where((F.col("role") == role) & (F.col("n") == n_games))
            .select("slate_id", "player", "n", "avg_fpts", "max_fpts", "sd_pct",
                    F.col("game_date").alias("last_game")))


def game_recency(rolling: DataFrame, as_of: DataFrame, block: int = 64,
                 newest: int | None = None) -> DataFrame:
    """Every earlier game of each slate and player-role, numbered newest first (gm = 1).

    With ``newest``, only that many games of each.

    Games are joined in blocks of ``block`` consecutive games: each slate and
    player asks for the blocks up to its newest game, so a join key holds at
    most ``block`` games however many one name has, and the work follows the
    output.
    """
    latest = as_of.select("slate_id", "player", "role", F.col("k").alias("k_latest"))
    last_block = F.floor((F.col("k_latest") - 1) / block)
    oldest = F.lit(1) if newest is None else F.greatest(F.lit(1), F.col("k_latest") - newest + 1)
    wanted = latest.select("*", oldest.alias("k_oldest"), F.explode(F.sequence(
        F.floor((oldest - 1) / block), last_block)).alias("_block"))
    games = rolling.select("player", "role", "k", "game_id", "game_date", "fpts",
                           F.floor((F.col("k") - 1) / block).alias("_block"))
    return (wanted.join(games, ["player", "role", "_block"], "inner")
            .where(F.col("k").between(F.col("k_oldest"), F.col("k_latest")))
            .select("slate_id", "player", "role", "game_id", "game_date", "fpts",
                    (F.col("k_latest") - F.col("k") + 1).cast("int").alias("gm")))


def combine_form(skater_form: DataFrame, goalie_form: DataFrame) -> DataFrame:
    """Both roles stacked; equal (slate, player, statistics) rows keep the latest last_game."""
    stacked = skater_form.unionByName(goalie_form)
    return stacked.groupBy("slate_id", "player", "avg_fpts", "max_fpts", "sd_pct").agg(
        F.max("last_game").alias("last_game"))


def slates_alike(slates: DataFrame) -> DataFrame:
    """One row per set of slates with the same dates: ``like`` (one of their ids) and ``slate_ids``.

    Form depends on a slate's date only, so it is worked out for ``like`` and copied.
    """
    dated = slates.where(F.col("slate_date").isNotNull()).groupBy("slate_id").agg(
        F.sort_array(F.collect_list("slate_date")).alias("dates"))
    key = F.coalesce(F.col("slate_id"), F.lit(-1 << 63))
    return dated.groupBy("dates").agg(
        F.min(key).alias("like"), F.collect_list(F.struct("slate_id")).alias("slate_ids"))


def for_every_slate(rows: DataFrame, alike: DataFrame) -> DataFrame:
    """Rows of one slate of each set, repeated for all slates of the set.

    The sets are as few as the dates with slates, so they are broadcast and the
    repeated rows, slates times players, are never shuffled.
    """
    others = [c for c in rows.columns if c != "slate_id"]
    sets = F.broadcast(alike.select("like", "slate_ids"))
    return (rows.join(sets, rows["slate_id"] == sets["like"], "inner")
            .select(F.explode("slate_ids").alias("_slate"), *others)
            .select(F.col("_slate.slate_id").alias("slate_id"), *others))


class FormTables:
    """Form tables of one set of scores, slates and aliases, sharing one plan.

    ``roles`` names the roles that will be asked for; the games of others are left out.
    Without ``players``, form is worked out once per date and then copied to its slates.
    """

    def __init__(self, skaters: DataFrame, goalies: DataFrame, games: DataFrame,
                 slates: DataFrame, aliases: DataFrame, rules: FormRules = FormRules(),
                 players: DataFrame | None = None, roles: tuple[str, ...] = ("skater", "goalie")):
        self.rules = rules
        history = resolve_history(score_history(skaters, goalies, games, rules), aliases)
        games_by_role = {"skater": rules.skater_games, "goalie": rules.goalie_games}
        self.rolling = rolling_form(history, {role: games_by_role[role] for role in roles})
        self.alike = slates_alike(slates) if players is None else None
        if self.alike is not None:
            slates = self.alike.select(F.col("like").alias("slate_id"), F.explode("dates").alias("slate_date"))
        self.as_of = as_of_slates(self.rolling, slates, players=players)

    def _skaters(self) -> DataFrame:
        return recent_form(self.as_of, "skater", self.rules.skater_games)

    def _goalies(self) -> DataFrame:
        return recent_form(self.as_of, "goalie", self.rules.goalie_games)

    def _copied(self, rows: DataFrame) -> DataFrame:
        return rows if self.alike is None else for_every_slate(rows, self.alike)

    def skaters(self) -> DataFrame:
        return self._copied(self._skaters())

    def goalies(self) -> DataFrame:
        return self._copied(self._goalies())

    def combined(self) -> DataFrame:
        return self._copied(combine_form(self._skaters(), self._goalies()))

    def recency(self, newest: int | None = None) -> DataFrame:
        return self._copied(game_recency(self.rolling, self.as_of, newest=newest))
