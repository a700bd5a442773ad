"""Site spellings proposed for feed names that the alias list misses."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from icecap.functions.names import normalize_name


def letters(text: str) -> str:
    """Letters alone in lower case, accents taken off: ``J.-L. O'Né`` gives ``jlone``."""
    return "".join(c for c in unicodedata.normalize("NFD", text) if c.isalpha()).lower()


def letter_key(name: Column) -> Column:
    """(initial, surname, whole) of a name by letters alone; the surname follows the first space."""
    @F.pandas_udf("initial string, surname string, whole string")
    def keys(names: pd.Series) -> pd.DataFrame:
        whole = names.map(letters)
        return pd.DataFrame({"initial": whole.str[:1], "whole": whole,
                             "surname": names.map(lambda n: letters(n.partition(" ")[2]))})[
            ["initial", "surname", "whole"]]
    return keys(name)


def suggest_aliases(box: DataFrame, salary_files: DataFrame, aliases: DataFrame) -> DataFrame:
    """Unresolved feed names with the site names of equal initial, surname and team.

    Only distinct names are compared, in groups of one initial, surname and team.
    """
    feed = (box.select("player", "team").distinct()
            .select(normalize_name("player").alias("player"), "team").where("player IS NOT NULL"))
    site = salary_files.select(F.col("name").alias("dk_name"), F.col("team_abbrev").alias("team")
                               ).where("dk_name IS NOT NULL").distinct()
    open_names = (feed.join(site.select(F.col("dk_name").alias("player")), "player", "left_anti")
                  .join(aliases.select("player"), "player", "left_anti"))
    left = open_names.withColumn("key", letter_key(F.col("player"))).select(
        "player", "team", "key.initial", "key.surname", F.col("key.whole").alias("whole"))
    right = site.withColumn("key", letter_key(F.col("dk_name"))).select(
        "dk_name", "team", "key.initial", "key.surname", F.col("key.whole").alias("site_whole"))
    found = (left.where("surname <> ''").join(right, ["team", "initial", "surname"])
             .select("player", "dk_name", (F.col("whole") == F.col("site_whole")).alias("same_name"))
             .distinct())
    return found.withColumn("choices", F.count("*").over(Window.partitionBy("player")))
