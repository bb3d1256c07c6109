"""Compare bookmakers by closing line accuracy, pricing and market suspensions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.betting import over_under_side, payout_from_odds
from chalkline.operators.ordering import latest_per_key, running_aggregate
from chalkline.operators.skew import find_hot_keys
from chalkline.plans.feed import season
from chalkline.plans.games import final_score_aggregates
from chalkline.plans.quotes import MARKET_KEY, QUOTE_ORDER, get_bookmaker_lines
from chalkline.sources.readers import read_pitches, read_table


def _implied_probability(price_col: str) -> Column:
    """Return the break-even win probability for the odds in ``price_col``."""
    return 1 / (1 + payout_from_odds(F.col(price_col)))


def bookmaker_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bookmaker's margin and closing quote accuracy per season.

    ``margin`` is the overround a bettor must overcome: the two implied probabilities summed, minus
    1. ``brier`` is the Brier score of the no-vig over probability; a coin flip scores 0.25.
    """
    lines = get_bookmaker_lines(read_table(spark, data_dir, "odds_quotes"))
    games = (
        read_pitches(spark, data_dir)
        .groupBy("game_pk", season())
        .agg(*final_score_aggregates())
    )
    over_prob = _implied_probability("over_price")
    under_prob = _implied_probability("under_price")
    went_over = (over_under_side("total_runs", "close") == "over").cast("int")
    error = F.col("close") - F.col("total_runs")
    return (
        lines.join(games, "game_pk")
        .groupBy("season", "bookmaker")
        .agg(
            F.count("*").alias("games"),
            F.avg(over_prob + under_prob - 1).alias("margin"),
            F.avg(error).alias("line_bias"),
            F.avg(F.abs(error)).alias("line_error"),
            F.avg((over_prob / (over_prob + under_prob) - went_over) ** 2).alias(
                "brier"
            ),
        )
    )


def best_closing_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each game's best closing over and under offers across bookmakers.

    Offers are ranked by most favourable line, then best price, then bookmaker name. Bookmakers with
    betting suspended at game start are excluded. When ``middle`` is positive, a total between the
    two lines wins both bets.
    """

    def best_offer(side: str, line_sort_key: Column) -> Column:
        price = F.col(f"{side}_price")
        sort_key = F.struct(line_sort_key, -payout_from_odds(price), "bookmaker")
        offer = F.struct(
            F.col("bookmaker").alias(f"{side}_bookmaker"),
            F.col("total_line").alias(f"{side}_line"),
            price,
        )
        return F.min_by(
            offer, F.when(payout_from_odds(price).isNotNull(), sort_key)
        ).alias(side)

    quotes = read_table(spark, data_dir, "odds_quotes").filter("quoted_at < starts_at")
    return (
        latest_per_key(quotes.drop("starts_at", "received_at"), MARKET_KEY, QUOTE_ORDER)
        .dropna(subset=["total_line"])
        .groupBy("game_pk")
        .agg(
            best_offer("over", F.col("total_line")),
            best_offer("under", -F.col("total_line")),
        )
        .select("game_pk", "over.*", "under.*")
        .withColumn("middle", F.col("under_line") - F.col("over_line"))
    )


def market_suspensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the intervals when a bookmaker had no line on a game, with the lines before and after.

    A live strategy cannot bet during a suspension. ``resumed_at`` is null if betting never resumed.
    """
    quotes = read_table(spark, data_dir, "odds_quotes").select(
        *MARKET_KEY, *QUOTE_ORDER, "total_line"
    )
    is_priced = F.isnotnull("total_line")
    priced_quote = F.when(is_priced, F.struct(*QUOTE_ORDER, "total_line"))
    # Group by the previous priced quote, shared by a suspension's quotes and the one that ends it.
    with_last_priced = running_aggregate(
        quotes.distinct().withColumn("last_priced", priced_quote),
        MARKET_KEY,
        QUOTE_ORDER,
        ["last_priced"],
        F.max,
        inclusive=False,
        hot=find_hot_keys(quotes, MARKET_KEY),
    )
    intervals = with_last_priced.groupBy(*MARKET_KEY, "last_priced").agg(
        F.min(F.when(~is_priced, F.struct(*QUOTE_ORDER))).alias("opening"),
        F.max(priced_quote).alias("ending"),
    )
    return intervals.filter(F.isnotnull("opening")).select(
        "opening.quote_id",
        *MARKET_KEY,
        F.col("opening.quoted_at").alias("suspended_at"),
        F.col("ending.quoted_at").alias("resumed_at"),
        F.col("last_priced.total_line").alias("line_before"),
        F.col("ending.total_line").alias("line_after"),
    )
