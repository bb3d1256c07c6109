"""The season sheets of betting lines: loading them, and finding each row's game."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.operators.ordering import latest_per_key
from chalkline.operators.skew import salted_join
from chalkline.plans.games import list_games
from chalkline.session import materialize
from chalkline.sources.odds_sheets import read_odds_sheets
from chalkline.sources.readers import read_pitches, read_table
from chalkline.sources.tables import KeyedTable
from chalkline.sources.warehouse import Warehouse

FIXTURE_KEY = ["game_date", "home_team", "away_team"]
LINE_COLUMNS = ["open_ou", "close_ou", "over_price", "under_price"]


def normalize_odds(odds: DataFrame) -> DataFrame:
    """Coalesce the line columns' alternate spellings and parse the season from the file name."""
    filename_year = F.regexp_extract("source_file", r"([0-9]{4})\.[^.]*\z", 1)
    return odds.select(
        "odds_id",
        filename_year.try_cast("int").alias("season"),
        "game_pk",
        "game_date",
        "home_team",
        "away_team",
        F.coalesce("openou", "open_ou").alias("open_ou"),
        F.coalesce("closeou", "close_ou").alias("close_ou"),
        "over_price",
        "under_price",
        "source_file",
    )


def get_latest_lines(odds: DataFrame) -> DataFrame:
    """Return each game's latest lines and prices, without filling nulls from earlier entries."""
    entries = odds.dropna(subset=["game_pk"]).select(
        "game_pk", "odds_id", *LINE_COLUMNS
    )
    return latest_per_key(entries, ["game_pk"], ["odds_id"]).drop("odds_id")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each game's latest lines and prices directly from the ``odds`` input."""
    return get_latest_lines(normalize_odds(read_table(spark, data_dir, "odds")))


def with_status(odds: DataFrame) -> DataFrame:
    """Add a ``status`` column: ``current``, or the reason the entry is not current for its game."""
    # Join on the unique odds_id rather than game_pk to avoid skew from games with many entries.
    latest_ids = odds.groupBy("game_pk").agg(F.max("odds_id").alias("odds_id"))
    latest_ids = latest_ids.select("odds_id", F.lit(True).alias("is_last"))
    status = (
        F.when(F.isnull("game_pk"), "no_game")
        .when(F.isnull("is_last"), "superseded")
        .when(F.isnull("close_ou"), "no_line")
        .otherwise("current")
    )
    return (
        odds.join(latest_ids, "odds_id", "left")
        .withColumn("status", status)
        .drop("is_last")
    )


def odds_table(store: Warehouse) -> KeyedTable:
    return store.keyed_table("odds", ["odds_id"])


def store_odds(store: Warehouse, sheets: DataFrame) -> None:
    """Store odds sheets, replacing any existing rows with the same source file name.

    Loading a sheet can change which entries in other sheets are superseded, so their status is
    recomputed for the affected games.
    """
    table = odds_table(store)
    incoming = normalize_odds(sheets)
    if not table.exists():
        table.replace(with_status(incoming))
        return
    existing = table.read().drop("status")
    files = materialize(incoming.select("source_file").distinct())
    replaced = existing.join(files, "source_file", "left_semi")
    games = incoming.select("game_pk").union(replaced.select("game_pk")).distinct()
    affected = existing.join(files, "source_file", "left_anti").join(
        games, "game_pk", "left_semi"
    )
    stale_keys = materialize(
        replaced.select("odds_id").union(affected.select("odds_id"))
    )
    table.replace_part(
        with_status(materialize(incoming.unionByName(affected))), stale_keys
    )


def ingest_odds(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    sheets: str | None = None
) -> DataFrame:
    """Store all seasons' betting lines in a common schema, marking each game's current entry.

    The input is the combined ``odds`` table or, if ``sheets`` is set, a directory of CSV or Parquet
    exports. Reloading a sheet replaces its rows and keeps those of other sheets.
    """
    store = Warehouse(spark, warehouse)
    source = (
        read_odds_sheets(spark, sheets)
        if sheets
        else read_table(spark, data_dir, "odds")
    )
    store_odds(store, source)
    return odds_table(store).read().drop("source_file")


def normalize_fixture_key() -> list[Column]:
    """Return the date and team join keys, normalized because sheets are entered manually."""
    teams = [F.lower(F.trim(name)).alias(name) for name in ("home_team", "away_team")]
    return [F.col("game_date"), *teams]


def find_candidate_games(games: DataFrame) -> DataFrame:
    """Count ``candidates`` per normalized fixture key; ``found_game`` is the lowest game id."""
    fixtures = games.select("game_pk", *normalize_fixture_key()).groupBy(*FIXTURE_KEY)
    return fixtures.agg(
        F.count("*").alias("candidates"), F.min("game_pk").alias("found_game")
    )


def match_odds_to_games(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Match each odds row to a game by date and teams, or validate its existing game id.

    Ambiguous doubleheader matches are left unresolved. Rows that still have no game are written,
    with their original values, to ``doubtful_odds`` for manual review.
    """
    odds = read_table(spark, data_dir, "odds")
    games = (
        list_games(read_pitches(spark, data_dir))
        .select("game_pk", *normalize_fixture_key())
        .dropna()
    )
    entries = odds.select("odds_id", "game_pk", *normalize_fixture_key())
    confirmed = entries.join(games, ["game_pk", *FIXTURE_KEY], "left_semi")
    status = (
        F.when(F.col("is_confirmed"), "confirmed")
        .when(F.isnotnull("game_pk"), "unconfirmed")
        .when(F.col("candidates") == 1, "matched")
        .when(F.col("candidates") > 1, "ambiguous")
        .otherwise("unmatched")
    )
    resolved_game_pk = F.coalesce(
        "game_pk", F.when(F.col("candidates") == 1, F.col("found_game"))
    )
    matches = materialize(
        salted_join(entries, find_candidate_games(games), FIXTURE_KEY, "left")
        .join(
            confirmed.select("odds_id", F.lit(True).alias("is_confirmed")),
            "odds_id",
            "left",
        )
        .fillna(0, ["candidates"])
        .select(
            "odds_id",
            resolved_game_pk.alias("game_pk"),
            "candidates",
            status.alias("status"),
        )
    )
    unresolved = odds.join(
        matches.filter(F.isnull("game_pk")).drop("game_pk"), "odds_id"
    )
    Warehouse(spark, warehouse).keyed_table("doubtful_odds", ["odds_id"]).replace(
        unresolved
    )
    return matches
