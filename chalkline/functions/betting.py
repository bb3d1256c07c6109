"""Column expressions for settling over/under bets at American odds."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def over_under_side(total: str, line: str) -> Column:
    """Return ``over`` or ``under``, or null if the total equals the line or either is null."""
    return F.when(F.col(total) > F.col(line), "over").when(
        F.col(total) < F.col(line), "under"
    )


def total_label(total: str, line: str) -> Column:
    """Return ``over``, ``under`` or ``push``, or null if the total or the line is null."""
    return over_under_side(total, line).when(F.col(total) == F.col(line), "push")


def label_counts() -> list[Column]:
    """Return aggregates that count a group's games, in total and per ``label`` value."""
    label = F.col("label")
    return [
        F.count("*").alias("games"),
        F.count_if(label == "over").alias("overs"),
        F.count_if(label == "under").alias("unders"),
        F.count_if(label == "push").alias("pushes"),
    ]


def payout_from_odds(odds: Column) -> Column:
    """Return the profit on a winning unit stake, or null for invalid odds between -100 and 100."""
    odds = odds.cast("double")
    return F.when(odds >= 100, odds / 100).when(odds <= -100, 100 / -odds)
