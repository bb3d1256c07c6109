"""Backtest over/under bets at closing prices, staking one unit per bet."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.functions.betting import over_under_side, payout_from_odds
from chalkline.functions.numbers import STABLE_DECIMALS
from chalkline.operators.skew import salted_join
from chalkline.operators.trailing import trailing_sums
from chalkline.plans.form import LOOKBACK_DAYS
from chalkline.plans.labels import read_settled_games
from chalkline.session import materialize
from chalkline.sources.warehouse import Warehouse

# The bootstrap distribution of the mean is smoothed with this bandwidth (in standard errors), so
# the inversion integral can be approximated by a finite sum with this frequency step.
SMOOTHING_BANDWIDTH = 0.02
FREQUENCY_STEP = 0.4


def grade_bets(games: DataFrame, forecast_col: str) -> DataFrame:
    """Add ``bet`` and ``profit`` to settled games, betting the side ``forecast_col`` predicts.

    If the forecast equals the line or the price is invalid, ``bet`` is null and ``profit`` is 0.
    """
    side = over_under_side(forecast_col, "close_ou")
    price = F.when(side == "over", F.col("over_price")).when(
        side == "under", F.col("under_price")
    )
    profit = (
        F.when(F.isnull("bet") | (F.col("label") == "push"), 0.0)
        .when(F.col("bet") == F.col("label"), payout_from_odds(price))
        .otherwise(-1.0)
    )
    bets = games.withColumn("bet", F.when(payout_from_odds(price).isNotNull(), side))
    return bets.withColumn("profit", profit)


def recent_scoring_forecast(
    games: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Forecast each game's total as the mean total of recent games involving either team.

    Uses inclusion-exclusion: the home team's games plus the away team's, minus head-to-head games.
    The three trailing sums avoid a self-join of each game to every earlier one.
    """
    home = F.col("home_team")
    away = F.col("away_team")

    def signed_pair(team_a: Column, team_b: Column, sign: int) -> Column:
        return F.struct(
            team_a.alias("one"), team_b.alias("other"), F.lit(sign).alias("sign")
        )

    head_to_head = signed_pair(F.least(home, away), F.greatest(home, away), -1)
    pairs = F.inline(
        F.array(signed_pair(home, home, 1), signed_pair(away, away, 1), head_to_head)
    )
    exploded = games.select(
        "game_pk", "game_date", "total_runs", F.lit(1).alias("games"), pairs
    )
    recent = trailing_sums(
        exploded, ["one", "other"], ["total_runs", "games"], lookback_days
    )
    runs, game_count = (
        F.sum(F.col("sign") * F.col(name)) for name in ("total_runs", "games")
    )
    return (
        salted_join(
            exploded.drop("total_runs", "games"), recent, ["one", "other", "game_date"]
        )
        .groupBy("game_pk")
        .agg(F.try_divide(runs, game_count).alias("forecast"))
    )


def recent_scoring_bets(settled_games: DataFrame) -> DataFrame:
    """Return the graded bets placed using :func:`recent_scoring_forecast`."""
    games = materialize(settled_games)
    graded = grade_bets(
        games.join(recent_scoring_forecast(games), "game_pk"), "forecast"
    )
    return graded.dropna(subset=["bet"]).select(
        "game_pk",
        "game_date",
        "forecast",
        "close_ou",
        "total_runs",
        "label",
        "bet",
        "profit",
    )


def daily_ledger(bets: DataFrame) -> DataFrame:
    """Return each day's win/loss/push record, profit, cumulative profit and drawdown."""
    is_win = F.col("bet") == F.col("label")
    is_push = F.col("label") == "push"
    daily_totals = bets.groupBy("game_date").agg(
        F.count("*").alias("bets"),
        F.count_if(is_win).alias("wins"),
        F.count_if(~is_win & ~is_push).alias("losses"),
        F.count_if(is_push).alias("pushes"),
        F.sum("profit").alias("profit"),
    )
    # An unpartitioned window is safe here: it has one row per day, regardless of bet volume.
    running_window = Window.orderBy("game_date")
    peak = F.greatest(F.max("cumulative_profit").over(running_window), F.lit(0.0))
    ledger = daily_totals.withColumn(
        "cumulative_profit", F.sum("profit").over(running_window)
    )
    return ledger.withColumn("drawdown", peak - F.col("cumulative_profit"))


def totals_backtest(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Backtest the recent-scoring strategy against the closing line and return the daily ledger.

    This strategy is the baseline for models. Its bets are written to ``recent_scoring_bets``.
    """
    table = Warehouse(spark, warehouse).keyed_table(
        "recent_scoring_bets", ["game_pk"], "game_date"
    )
    return daily_ledger(
        table.replace(recent_scoring_bets(read_settled_games(spark, data_dir)))
    )


def bootstrap_interval(
    bets: DataFrame, *by: Column | str, confidence: float = 0.95
) -> DataFrame:
    """Return the mean ``profit`` and its bootstrap confidence interval for each group.

    No sampling is needed. The characteristic function of a sum of resampled bets is a power of that
    of a single bet, and Gil-Pelaez inversion gives its CDF. This matches infinite resampling up to
    a small smoothing error, even for skewed profits. The windows hold one row per distinct price.
    """
    profit_counts = bets.groupBy(*by, "profit").count()
    keys = profit_counts.columns[: len(by)]
    window = Window.partitionBy(*keys)
    profit = F.col("profit")
    n = F.col("bets")
    mean = F.col("mean_profit")
    std_err = F.col("error")
    weight = F.col("count") / n
    t = F.col("t")
    group_cols = [*keys, "bets", "mean_profit", "error", "least", "most"]
    angle = t * F.zeroifnull(F.try_divide(profit - mean, n * std_err))
    # Compute 1 minus the real part directly to preserve precision for groups with billions of bets.
    one_minus_re = F.sum(weight * 2 * F.sin(angle / 2) ** 2)
    im = F.sum(weight * F.sin(angle))
    log_modulus = (
        n / 2 * F.log1p(one_minus_re * (one_minus_re - 2) + im**2)
        - (SMOOTHING_BANDWIDTH * t) ** 2 / 2
    )
    spectrum = (
        profit_counts.withColumn("bets", F.sum("count").over(window))
        .withColumns(
            {"least": F.min(profit).over(window), "most": F.max(profit).over(window)}
        )
        .withColumn(
            "mean_profit", F.round(F.sum(weight * profit).over(window), STABLE_DECIMALS)
        )
        .withColumn(
            "error", F.sqrt(F.sum(weight * (profit - mean) ** 2).over(window) / n)
        )
        .withColumn(
            "t",
            F.explode(
                F.sequence(
                    F.lit(0), F.lit(int(5 / SMOOTHING_BANDWIDTH / FREQUENCY_STEP))
                )
            ),
        )
        .withColumn("t", (t + 0.5) * FREQUENCY_STEP)
        .groupBy(*group_cols, t)
        .agg(
            F.exp(log_modulus).alias("size"),
            (n * F.atan2(im, 1 - one_minus_re)).alias("phase"),
        )
    )
    steps = int(10 / SMOOTHING_BANDWIDTH)
    z = F.col("z")
    tail_prob = (1 - confidence) / 2
    integrand = F.col("size") * F.sin(F.col("phase") - t * z) / t

    def quantile(probability: float) -> Column:
        z_score = F.min(F.when(F.col("below") >= probability, z))
        estimate = F.round(mean + std_err * z_score, STABLE_DECIMALS)
        return F.least(F.greatest(estimate, "least"), "most")

    return (
        spectrum.withColumn("z", F.explode(F.sequence(F.lit(-steps), F.lit(steps))))
        .withColumn("z", z * SMOOTHING_BANDWIDTH / 2)
        .groupBy(*group_cols, z)
        .agg((0.5 - F.sum(integrand) * FREQUENCY_STEP / math.pi).alias("below"))
        .groupBy(*group_cols)
        .agg(quantile(tail_prob).alias("low"), quantile(1 - tail_prob).alias("high"))
        .drop("error", "least", "most")
    )


def backtest_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% CI for each season's backtest return per bet; not significant if it spans 0."""
    bets = recent_scoring_bets(read_settled_games(spark, data_dir))
    return bootstrap_interval(bets, F.year("game_date").alias("season"))
