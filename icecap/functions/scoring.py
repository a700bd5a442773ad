"""Fantasy-point expressions.

Weights are multiples of 0.1, so sums are taken in integer tenths and divided
once at the end: the result is the double nearest the exact decimal score,
whatever the order of evaluation. A null count makes the score null.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from icecap.rules import GoalieRules, SkaterRules


def at_least(count: Column | str, threshold: int) -> Column:
    """0/1 flag, null when the count is null."""
    c = F.col(count) if isinstance(count, str) else count
    return (c >= F.lit(threshold)).cast("int")


def weighted_points(terms: list[tuple[Column, float]]) -> Column:
    """Sum of count * weight, exact when every weight is a whole number of tenths."""
    tenths = [w * 10 for _, w in terms]
    if all(abs(t - round(t)) < 1e-9 for t in tenths):
        total = None
        for (col, _), t in zip(terms, tenths):
            part = col.cast("long") * F.lit(int(round(t)))
            total = part if total is None else total + part
        return total.cast("double") / F.lit(10.0)
    total = None
    for col, w in terms:
        part = col.cast("double") * F.lit(float(w))
        total = part if total is None else total + part
    return total


def skater_bonus_flags(rules: SkaterRules = SkaterRules()) -> dict[str, Column]:
    """The four 0/1 bonus flags of a skater box-score row."""
    return {
        "hat": at_least("g", rules.hat_trick_goals),
        "shots5": at_least("s", rules.shots_bonus_at),
        "blocks3": at_least("bs", rules.blocks_bonus_at),
        "points3": at_least(F.col("g") + F.col("a"), rules.points_bonus_at),
    }


def skater_fpts(rules: SkaterRules = SkaterRules(), sog: Column | None = None,
                shp: Column | None = None) -> Column:
    """Skater points from g, a, s, bs, shootout goals and shorthanded points."""
    flags = skater_bonus_flags(rules)
    terms = [
        (F.col("g"), rules.goal), (F.col("a"), rules.assist),
        (F.col("s"), rules.shot), (F.col("bs"), rules.block),
        (shp if shp is not None else F.lit(0), rules.shorthanded_point),
        (sog if sog is not None else F.lit(0), rules.shootout_goal),
        (flags["hat"], rules.hat_trick_bonus), (flags["shots5"], rules.shots_bonus),
        (flags["blocks3"], rules.blocks_bonus), (flags["points3"], rules.points_bonus),
    ]
    return weighted_points(terms)


def goalie_fpts(rules: GoalieRules = GoalieRules()) -> Column:
    """Goalie points from sv, ga and the win, shutout, otl and sv_bns flags."""
    return weighted_points([
        (F.col("win"), rules.win), (F.col("sv"), rules.save),
        (F.col("ga"), rules.goal_against), (F.col("shutout"), rules.shutout),
        (F.col("otl"), rules.overtime_loss), (F.col("sv_bns"), rules.saves_bonus),
    ])
