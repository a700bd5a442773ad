"""Projected rosters from stored lineup pages.

Two page sources exist per slate. The primary page lists each team under a
``<Team> projected lineup`` heading as forward lines (three names), defence
pairs (two) and goalies (one); the fallback page only lists ``F. Surname``
names. A slate uses the primary page when it is dated on the slate date, else
the fallback page when that one is, else it gets no roster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from icecap.functions.dates import parse_month_day_year, strip_parenthesised
from icecap.functions.names import trim_unicode
from icecap.functions.salary import full_name_key, short_name_key
from icecap.operators.salaries import resolve_aliases
from icecap.sources.html import page_elements

PRIMARY_DATE = ".nhl-c-article__date time"
FALLBACK_DATE = "h1 span"
PRIMARY_LINES = "p"
FALLBACK_NAMES = ".pname, .name"
ALL_SELECTORS = [PRIMARY_DATE, FALLBACK_DATE, PRIMARY_LINES, FALLBACK_NAMES]

# Names of one line are parted by "--", a hyphen before a space or an en dash after one. Other
# hyphens belong to names.
LINE_SEPARATOR = r"--|- | –"
# A paragraph is noise when its first name holds a digit or one of these words.
NOISE = r"[0-9]|NHL|Scratched|Injured|Status report|Status Report|Suspended|Listen|Watch"
HEADING = r"[Pp]rojected|[Ll]ineup"
HEADING_SUFFIX = r" [Pp]rojected [Ll]ineup"
LINE_SIZES = {3: "F", 2: "D", 1: "G"}
# Fewest lines a complete team lists: forward lines, defence pairs, goalies.
MIN_LINES = {"F": 4, "D": 3, "G": 2}


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Every element the roster steps use, parsed once per page.

    Pages are few but each parse is CPU work, so they are spread over at least
    as many tasks as the cluster has cores before parsing.
    """
    spark = pages.sparkSession
    parts = max(spark.sparkContext.defaultParallelism,
                int(spark.conf.get("spark.sql.shuffle.partitions")))
    spread = pages.select("page_id", "slate_id", "source", "html").repartition(parts, "page_id")
    parsed = page_elements(spread, ALL_SELECTORS)
    return parsed.join(spread.select("page_id", "slate_id", "source"), "page_id", "inner")


def page_dates(pages: DataFrame, elements: DataFrame | None = None) -> DataFrame:
    """Date printed on each page; null when missing or unreadable."""
    elements = elements if elements is not None else parsed_pages(pages)
    wanted = ((F.col("source") == "primary") & (F.col("selector") == PRIMARY_DATE)) | (
        (F.col("source") == "fallback") & (F.col("selector") == FALLBACK_DATE))
    first = (elements.where(wanted).groupBy("page_id")
             .agg(F.min_by("text", "ord").alias("text")))
    text = F.when(F.col("source") == "fallback", strip_parenthesised(F.col("text"))).otherwise(
        F.col("text"))
    return (pages.select("page_id", "slate_id", "source").join(first, "page_id", "left")
            .select("page_id", "slate_id", "source",
                    parse_month_day_year(text).alias("page_date")))


def choose_roster_source(dates: DataFrame, slates: DataFrame) -> DataFrame:
    """'primary', 'fallback' or 'none' per slate (unreadable dates count as stale)."""
    fresh = dates.join(slates.select("slate_id", "slate_date"), "slate_id", "inner").where(
        F.col("page_date") == F.col("slate_date"))
    flags = fresh.groupBy("slate_id").agg(
        F.max((F.col("source") == "primary").cast("int")).alias("has_primary"),
        F.max((F.col("source") == "fallback").cast("int")).alias("has_fallback"))
    source = (F.when(F.col("has_primary") == 1, "primary")
              .when(F.col("has_fallback") == 1, "fallback").otherwise("none"))
    return slates.select("slate_id").join(flags, "slate_id", "left").select(
        "slate_id", source.alias("source"))


def chosen_pages(dates: DataFrame, sources: DataFrame, slates: DataFrame) -> DataFrame:
    """Pages a slate's roster is read from: its chosen source, dated on the slate date."""
    return (dates.join(sources, ["slate_id", "source"], "inner")
            .join(slates.select("slate_id", "slate_date"), "slate_id", "inner")
            .where(F.col("page_date") == F.col("slate_date"))
            .select("page_id", "slate_id", "source"))


def primary_paragraphs(elements: DataFrame) -> DataFrame:
    return elements.where((F.col("source") == "primary") & (F.col("selector") == PRIMARY_LINES)
                          ).select("page_id", "slate_id", "ord", "text")


def _team_lines(paragraphs: DataFrame) -> DataFrame:
    """Paragraphs with their names (trimmed) and the team of the nearest heading above.

    Noise and blank paragraphs are dropped before teams are carried down; then headings,
    rows before the first heading and teams containing 'Below' are dropped.
    """
    names = F.transform(F.split("text", LINE_SEPARATOR, -1), trim_unicode)
    first = F.get("players", 0)
    heading = F.when(first.rlike(HEADING), F.regexp_replace(first, HEADING_SUFFIX, ""))
    down = (Window.partitionBy("page_id").orderBy("ord")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (paragraphs.withColumn("players", names).where(~first.rlike(NOISE) & (first != ""))
            .withColumn("heading", heading)
            .withColumn("team", F.last("heading", ignorenulls=True).over(down))
            .where(F.col("heading").isNull() & F.col("team").isNotNull()
                   & ~F.col("team").contains("Below")))


def fill_down_team(paragraphs: DataFrame) -> DataFrame:
    """Text of each roster line, unchanged, with its team: the rows of ``classify_roster_lines``."""
    return _team_lines(paragraphs).select("page_id", "ord", "text", "team")


def classify_roster_lines(paragraphs: DataFrame) -> DataFrame:
    """Roster lines of primary pages: team, position (F/D/G by name count), line, names.

    Lines are numbered within their page, team and position.
    """
    size = F.size("players")
    pos = F.when(size == 3, "F").when(size == 2, "D").when(size == 1, "G")
    depth = Window.partitionBy("page_id", "team", "pos").orderBy("ord")
    return _team_lines(paragraphs).withColumn("pos", pos).select(
        "page_id", "slate_id", "ord", "team", "pos", F.row_number().over(depth).alias("line"), "players")


def explode_roster(lines: DataFrame) -> DataFrame:
    """One row per name of each roster line, trimmed; empty names dropped."""
    return (lines.select("page_id", "slate_id", "ord", "team", "pos", "line",
                         F.explode("players").alias("raw"))
            .select("page_id", "slate_id", "ord", trim_unicode(F.col("raw")).alias("player"),
                    "team", "pos", "line")
            .where(F.col("player") != ""))


def incomplete_rosters(lines: DataFrame) -> DataFrame:
    """Teams with fewer than 4 forward lines, 3 defence pairs or 2 goalies (zeros included)."""
    counts = lines.where(F.col("pos").isin(*MIN_LINES)).groupBy("page_id", "team", "pos").agg(
        F.count(F.lit(1)).alias("n"))
    teams = lines.select("page_id", "team").distinct().select(
        "page_id", "team", F.explode(F.array(*[F.lit(p) for p in MIN_LINES])).alias("pos"))
    need = F.create_map(*[x for p, n in MIN_LINES.items() for x in (F.lit(p), F.lit(n))])
    return (teams.join(counts, ["page_id", "team", "pos"], "left").fillna(0, subset=["n"])
            .where(F.col("n") < need[F.col("pos")])
            .select("page_id", "team", "pos", "n"))


def price_roster(players: DataFrame, salaries: DataFrame, aliases: DataFrame) -> DataFrame:
    """Listed players joined to the slate's cleaned salaries by exact (resolved) name.

    Unmatched players stay with null salary columns; namesakes fan out. The team
    becomes the salary file's team code when matched.
    """
    resolved = resolve_aliases(players, aliases, "player", "player")
    priced = salaries.select("slate_id", F.col("name").alias("player"), "id", "salary",
                             F.col("team").alias("team_code"), "opp", "c", "w", "d", "g",
                             "util", "dk_pts")
    return (resolved.join(priced, ["slate_id", "player"], "left")
            .withColumn("page_team", F.col("team"))
            .withColumn("team", F.coalesce(F.col("team_code"), F.col("team")))
            .drop("team_code"))


def short_name_keys(elements: DataFrame) -> DataFrame:
    """(first, last7) keys of fallback-page names; non-matching text dropped."""
    names = elements.where((F.col("source") == "fallback")
                           & (F.col("selector") == FALLBACK_NAMES))
    key = short_name_key(F.col("text"))
    return (names.select("page_id", "slate_id", "ord", key["first"].alias("first"),
                         key["last7"].alias("last7"))
            .where(F.col("first").isNotNull()))


def match_by_name_key(keys: DataFrame, salaries: DataFrame) -> DataFrame:
    """Salary rows whose full-name key is among a slate's page keys.

    ``ord`` is the first page position of the key, so the rows keep page order.
    """
    page = keys.groupBy("slate_id", "first", "last7").agg(F.min("ord").alias("ord"))
    key = full_name_key(F.col("name"))
    keyed = salaries.withColumns({"first": key["first"], "last7": key["last7"]})
    return keyed.join(page, ["slate_id", "first", "last7"], "inner").select(
        "slate_id", "id", "name", "team", F.lit(None).cast("string").alias("pos"),
        F.lit(None).cast("int").alias("line"), "ord", "salary", "opp", "c", "w", "d", "g",
        "util", "dk_pts")


def unmatched_name_keys(keys: DataFrame, salaries: DataFrame) -> DataFrame:
    """Distinct page keys with no salary row of the slate having the same key."""
    key = full_name_key(F.col("name"))
    salary_keys = salaries.select("slate_id", key["first"].alias("first"),
                                  key["last7"].alias("last7"))
    return (keys.select("slate_id", "first", "last7").distinct()
            .join(salary_keys, ["slate_id", "first", "last7"], "left_anti"))
