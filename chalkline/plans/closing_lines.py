"""One closing line per game, from the season sheets and the bookmakers' quotes together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.numbers import has_moved
from chalkline.operators.skew import salted_join
from chalkline.plans.games import list_games
from chalkline.plans.odds import (
    FIXTURE_KEY,
    find_candidate_games,
    normalize_odds,
    normalize_fixture_key,
)
from chalkline.plans.quotes import closing_line_consensus
from chalkline.session import materialize
from chalkline.sources.odds_sheets import read_closing_sheets
from chalkline.sources.readers import read_pitches, read_table
from chalkline.sources.warehouse import Warehouse


def _match_entries_to_games(sheets: DataFrame, games: DataFrame) -> DataFrame:
    """Deduplicate sheet rows and fill in missing game ids where exactly one game matches."""
    line = F.col("close_ou").alias("line")
    entries = normalize_odds(sheets).select(
        "source_file", "game_pk", *normalize_fixture_key(), line
    )
    unambiguous_games = find_candidate_games(games).filter(F.col("candidates") == 1)
    matched = salted_join(entries.distinct(), unambiguous_games, FIXTURE_KEY, "left")
    game_pk = F.coalesce("game_pk", "found_game")
    return matched.withColumn("game_pk", game_pk).select(*entries.columns)


def _settle_games(games: DataFrame, entries: DataFrame, market: DataFrame) -> DataFrame:
    line = F.col("line")
    market_line = F.col("market_line")
    count = F.col("sheet_lines")
    nearest_line = F.min(F.struct(F.abs(line - market_line), line))["line"].alias(
        "line"
    )
    game_lines = (
        games.join(market, "game_pk", "left")
        .join(entries.select("game_pk", line).dropna().distinct(), "game_pk", "left")
        .groupBy("game_pk", "game_date", market_line)
        .agg(F.count(line).alias("sheet_lines"), nearest_line)
    )
    close_line = F.when(count == 0, market_line).when(
        (count == 1) | market_line.isNotNull(), line
    )
    status = (
        F.when((count == 0) & market_line.isNull(), "missing")
        .when(count == 0, "market_only")
        .when(count > 1, "conflict")
        .when(market_line.isNull(), "sheet_only")
        .when(has_moved(line, market_line), "differs")
        .otherwise("agreed")
    )
    result_cols = [close_line.alias("close_line"), status.alias("status")]
    return game_lines.select("game_pk", "game_date", count, market_line, *result_cols)


def reconcile_closing_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    sheets: str | None = None
) -> DataFrame:
    """Resolve each played game's closing line from sheets and quotes, flagging gaps and conflicts.

    Sheets take precedence, with the market consensus as a fallback. If the sheets have several
    lines, the one closest to the consensus is used. ``sheets`` is a folder of exports, which need
    no row ids. Rows that conflict or match no played game go to ``doubtful_closing_lines``.
    """
    store = Warehouse(spark, warehouse)
    source = (
        read_closing_sheets(spark, sheets)
        if sheets
        else read_table(spark, data_dir, "odds")
    )
    games = materialize(list_games(read_pitches(spark, data_dir)))
    entries = materialize(_match_entries_to_games(source, games))
    market = closing_line_consensus(spark, data_dir).withColumnRenamed(
        "close_line", "market_line"
    )
    table = store.keyed_table("closing_lines", ["game_pk"], "game_date")
    reconciled = table.replace(_settle_games(games, entries, market))

    problem = F.coalesce("status", F.lit("no_game")).alias("problem")
    joined = salted_join(
        entries, reconciled.select("game_pk", "status"), ["game_pk"], "left"
    )
    flagged = joined.select(*entries.columns, problem).filter(
        "problem IN ('conflict', 'no_game')"
    )
    store.keyed_table("doubtful_closing_lines", ["game_pk"]).replace(flagged)
    return reconciled
