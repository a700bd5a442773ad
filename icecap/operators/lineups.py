"""Lineups: candidates per goalie, the exact selection, summaries and ranking.

Goalies facing the same opponent on a slate share one candidate pool and
differ only in the salary they leave, so one dynamic-programming table per
(slate, opponent) answers all of its goalies. Slates are solved in parallel with
``applyInPandas``; their number grows, while one is bounded by its players.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from icecap.operators.lineup_dp import solve
from icecap.operators.salaries import drop_excluded_names
from icecap.rules import LineupRules

PICKS_SCHEMA = "slate_id BIGINT, goalie_id BIGINT, id BIGINT, objective DOUBLE, salary_total BIGINT"
MEMBER_COLUMNS = ["id", "player", "team", "opp", "pos", "line", "salary", "dk_pts", "avg_fpts",
                  "max_fpts", "sd_pct", "pred", "c", "w", "d", "g", "util"]


def goalies_of(pool: DataFrame) -> DataFrame:
    """Goalies of each slate's pool; they need no history."""
    return pool.where(F.col("g")).select(
        "slate_id", F.col("id").alias("goalie_id"), F.col("player").alias("goalie"),
        F.col("team").alias("goalie_team"), "opp", F.col("salary").alias("goalie_salary"))


def lineup_skaters(blended: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Skaters with an objective, less null-id exclusions matched on name and team code."""
    return drop_excluded_names(blended, exclusions, name="player", team="team")


def candidate_groups(skaters: DataFrame, goalies: DataFrame) -> DataFrame:
    """Skaters of each (slate, goalie opponent) group: all not on that opponent.

    An equi-join on the slate with the residual ``team != opp`` against each
    slate's distinct goalie opponents, so skaters are copied once per opposing
    team rather than once per goalie.
    """
    opps = goalies.select("slate_id", F.col("opp").alias("group_opp")).distinct()
    return (skaters.join(opps, "slate_id", "inner")
            .where(~F.col("team").eqNullSafe(F.col("group_opp")))
            .select("slate_id", "group_opp", "id", "objective", "salary", "c", "w", "d", "util"))


def lineup_candidates(skaters: DataFrame, goalies: DataFrame) -> DataFrame:
    """For every goalie, the projected skaters not on the goalie's opponent."""
    groups = candidate_groups(skaters, goalies)
    g = goalies.select("slate_id", "goalie_id", F.col("opp").alias("group_opp"))
    return g.join(groups, ["slate_id", "group_opp"], "inner").select(
        "slate_id", "goalie_id", "id", "objective", "salary", "c", "w", "d", "util")


def solve_lineups(skaters: DataFrame, goalies: DataFrame,
                  rules: LineupRules = LineupRules()) -> DataFrame:
    """Chosen skaters per goalie: (slate_id, goalie_id, id, objective, salary_total).

    Infeasible goalies get no rows.
    """
    # Among UTIL players of one team, flag set and salary only the best ``skaters`` can be chosen.
    same = Window.partitionBy("slate_id", "team", "c", "w", "d", "util", "salary").orderBy(
        F.col("objective").desc(), F.col("id"))
    able = (skaters.where(F.col("objective").isNotNull() & F.col("salary").isNotNull())
            .withColumn("_rank", F.row_number().over(same))
            .where(~F.col("util") | (F.col("_rank") <= rules.skaters)))
    cand = able.select("slate_id", "team", F.lit("s").alias("kind"), "id", "objective",
                       F.col("salary").cast("bigint").alias("salary"), "c", "w", "d", "util")
    gk = goalies.where(F.col("goalie_salary").isNotNull()).select(
        "slate_id", F.col("opp").alias("team"), F.lit("g").alias("kind"),
        F.col("goalie_id").alias("id"), F.lit(None).cast("double").alias("objective"),
        F.col("goalie_salary").cast("bigint").alias("salary"), F.lit(False).alias("c"),
        F.lit(False).alias("w"), F.lit(False).alias("d"), F.lit(False).alias("util"))
    cap, n, mc, mw, md = (rules.salary_cap, rules.skaters, rules.min_centres,
                          rules.min_wings, rules.min_defence)
    decision_bytes = rules.max_decision_bytes

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        sk = pdf[pdf["kind"] == "s"].sort_values("id")
        gl = pdf[pdf["kind"] == "g"].sort_values("id")
        out = {"slate_id": [], "goalie_id": [], "id": [], "objective": [], "salary_total": []}
        slate = int(pdf["slate_id"].iloc[0])
        team = sk["team"].fillna("").to_numpy(), sk["team"].isna().to_numpy()
        columns = [sk[c].to_numpy() for c in ("id", "objective", "salary", "c", "w", "d", "util")]
        # Goalies facing the same team share their candidates: all skaters but that team's.
        for opp, same_opp in gl.groupby("team", dropna=False):
            others = ~team[1] if pd.isna(opp) else team[1] | (team[0] != opp)
            if not others.any():
                continue
            caps = [cap - int(s) for s in same_opp["salary"]]
            found = solve(*(x[others] for x in columns), caps, n, mc, mw, md, decision_bytes)
            for gid, res in zip(same_opp["id"], found):
                if res is None:
                    continue
                chosen, total, spent = res
                for pid in chosen:
                    out["slate_id"].append(slate)
                    out["goalie_id"].append(int(gid))
                    out["id"].append(pid)
                    out["objective"].append(float(total))
                    out["salary_total"].append(int(spent))
        return pd.DataFrame(out, columns=list(out)).astype(
            {"slate_id": "int64", "goalie_id": "int64", "id": "int64", "objective": "float64",
             "salary_total": "int64"})

    # The solve is CPU-bound on little data, so adaptive coalescing would pack
    # it into a few tasks; an explicit partition count keeps every core busy.
    spark = skaters.sparkSession
    parts = max(spark.sparkContext.defaultParallelism,
                int(spark.conf.get("spark.sql.shuffle.partitions")))
    return (cand.unionByName(gk).where(F.col("slate_id").isNotNull()).repartition(parts, "slate_id")
            .groupBy("slate_id").applyInPandas(run, PICKS_SCHEMA))


def lineup_optimum(picks: DataFrame) -> DataFrame:
    """Best objective and its lowest salary per goalie."""
    return picks.groupBy("slate_id", "goalie_id").agg(
        F.first("objective").alias("objective"), F.first("salary_total").alias("salary"))


def assemble_lineup(picks: DataFrame, pool: DataFrame, goalies: DataFrame) -> DataFrame:
    """Nine members per goalie: chosen skaters (pred = recent average) and the goalie
    (pred = site average)."""
    members = pool.select(*[c for c in MEMBER_COLUMNS if c != "pred"], "slate_id")
    chosen = (picks.select("slate_id", "goalie_id", "id").distinct()
              .join(members.where(~F.col("g")), ["slate_id", "id"], "inner")
              .withColumn("pred", F.col("avg_fpts")))
    keepers = (picks.select("slate_id", "goalie_id").distinct()
               .join(members.where(F.col("g")).withColumnRenamed("id", "goalie_id"),
                     ["slate_id", "goalie_id"], "inner")
               .withColumn("id", F.col("goalie_id"))
               .withColumn("pred", F.col("dk_pts")))
    cols = ["slate_id", "goalie_id", *MEMBER_COLUMNS]
    return chosen.select(*cols).unionByName(keepers.select(*cols))


def stack_sizes(members: DataFrame) -> DataFrame:
    """Members sharing the lineup's team and line number (position ignored)."""
    same = Window.partitionBy("slate_id", "goalie_id", "team", "line")
    return members.withColumn("stack", F.count(F.lit(1)).over(same))


def _all_or_null(expr, col: str):
    return F.when(F.count(col) == F.count(F.lit(1)), expr)


def skater_team_count(members: DataFrame) -> DataFrame:
    """Distinct teams among each lineup's skaters (a missing team counts once)."""
    sk = F.when(~F.col("g"), F.col("team"))
    has_null = F.max(F.when(~F.col("g") & F.col("team").isNull(), 1).otherwise(0))
    return members.groupBy("slate_id", "goalie_id").agg(
        (F.count_distinct(sk) + has_null).alias("n_teams"))


def lineup_summary(stacked: DataFrame) -> DataFrame:
    """Salary, site points, prediction, ceiling, stack score, risk and team count."""
    finite_risk = F.when(~F.isnan("sd_pct") & (F.abs("sd_pct") != float("inf")), F.col("sd_pct"))
    sums = stacked.groupBy("slate_id", "goalie_id").agg(
        _all_or_null(F.sum("salary"), "salary").cast("bigint").alias("salary"),
        _all_or_null(F.sum("dk_pts"), "dk_pts").alias("dk_pts"),
        _all_or_null(F.sum("pred"), "pred").alias("pred"),
        F.coalesce(F.sum("max_fpts"), F.lit(0.0)).alias("max"),
        F.avg("stack").alias("stack_score"),
        F.avg(finite_risk).alias("risk"))
    return sums.join(skater_team_count(stacked), ["slate_id", "goalie_id"], "inner")


def nest_lineups(stacked: DataFrame, summary: DataFrame, goalies: DataFrame) -> DataFrame:
    """One row per goalie: name, team, opponent, nested members and the summary."""
    member = F.struct(F.col("g").cast("int").alias("is_goalie"), "id", "player", "team", "pos",
                      "line", "salary", "dk_pts", "pred", "max_fpts", "sd_pct", "stack",
                      "c", "w", "d", "g", "util")
    nested = stacked.groupBy("slate_id", "goalie_id").agg(
        F.sort_array(F.collect_list(member)).alias("lineup"))
    g = goalies.select("slate_id", "goalie_id", "goalie", F.col("goalie_team").alias("team"),
                       "opp")
    return (g.join(nested, ["slate_id", "goalie_id"], "inner")
            .join(summary, ["slate_id", "goalie_id"], "inner"))


def rank_lineups(nested: DataFrame) -> DataFrame:
    """Rank per slate by prediction, ceiling, stack score (descending), then goalie id."""
    order = Window.partitionBy("slate_id").orderBy(
        F.col("pred").desc_nulls_last(), F.col("max").desc_nulls_last(),
        F.col("stack_score").desc_nulls_last(), F.col("goalie_id"))
    return nested.withColumn("rank", F.row_number().over(order))


def top_lineup_sheet(ranked: DataFrame, stacked: DataFrame) -> DataFrame:
    """Members of each slate's first-ranked lineup: centres, wings, defence, then goalie."""
    best = ranked.where(F.col("rank") == 1).select("slate_id", "goalie_id")
    members = stacked.join(best, ["slate_id", "goalie_id"], "inner")
    order = Window.partitionBy("slate_id").orderBy(
        F.col("g").asc(), F.col("c").desc(), F.col("w").desc(), F.col("d").desc(), F.col("id"))
    return members.select("slate_id", F.row_number().over(order).alias("sheet_order"),
                          "goalie_id", "id", "player", "team", "line", "salary", "c", "w", "d",
                          "g", "util", "pred")
