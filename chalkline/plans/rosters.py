"""Season rosters, and an audit of the joins that map players in the pitch feed to teams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.plans.feed import season
from chalkline.plans.register import clean_register, deduplicate_register, scan_register
from chalkline.sources.readers import read_pitches, read_table

MIN_LEADERBOARD_PA = 5


def link_stints(stints: DataFrame, stored_register: DataFrame) -> DataFrame:
    """Map stints to MLBAM IDs, dropping players who are missing from the register."""
    return stints.join(stored_register, F.col("playerid") == F.col("key_bbref")).select(
        F.col("key_mlbam").alias("batter"),
        F.col("yearid").alias("season"),
        "stint",
        "teamid",
    )


def count_plate_appearances(pitches: DataFrame) -> DataFrame:
    """Count each batter's plate appearances per season as ``pa``."""
    pa_count = F.count_distinct("game_pk", "at_bat_number").alias("pa")
    return pitches.groupBy(season(), "batter").agg(pa_count)


def scan_batting_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every player's batting line for each stint with a team."""
    return read_table(spark, data_dir, "batting_stints")


def season_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each player's team stints for the seasons covered by the pitch feed."""
    seasons = (
        read_pitches(spark, data_dir)
        .select(F.col("game_year").alias("yearid"))
        .distinct()
    )
    # Safe to broadcast: there is only one row per season.
    stints = scan_batting_stints(spark, data_dir).join(
        F.broadcast(seasons), "yearid", "left_semi"
    )
    return stints.select("playerid", "yearid", "stint", "teamid")


def crosswalk_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each MLBAM ID to its teams per season using the register."""
    return link_stints(
        scan_batting_stints(spark, data_dir), clean_register(spark, data_dir)
    )


def player_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first failed lookup that excludes each batter-season from ``batter_table``.

    Statuses are checked in order: ``unregistered`` (not in the raw register), ``not_stored``
    (dropped during cleaning), ``no_bbref`` (no Baseball-Reference ID) and ``no_stint`` (no stint
    that season). All other rows are ``linked``.
    """
    register = scan_register(spark, data_dir)
    stored_register = deduplicate_register(register)
    batter = F.col("key_mlbam").alias("batter")
    registered_batters = register.select(
        batter, F.lit(True).alias("is_registered")
    ).distinct()
    stored_batters = stored_register.select(
        batter, F.isnotnull("key_bbref").alias("has_bbref")
    )
    stints = link_stints(scan_batting_stints(spark, data_dir), stored_register)
    stint_counts = stints.groupBy("season", "batter").agg(F.count("*").alias("stints"))
    status = (
        F.when(F.isnull("is_registered"), "unregistered")
        .when(F.isnull("has_bbref"), "not_stored")
        .when(~F.col("has_bbref"), "no_bbref")
        .when(F.isnull("stints"), "no_stint")
        .otherwise("linked")
    )
    return (
        count_plate_appearances(read_pitches(spark, data_dir))
        .join(stint_counts, ["season", "batter"], "left")
        .join(registered_batters, "batter", "left")
        .join(stored_batters, "batter", "left")
        .withColumns({"status": status, "stints": F.zeroifnull("stints")})
        .select("season", "batter", "pa", "status", "stints")
    )


def traded_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players who changed teams within a season, and show how each source records them.

    ``batter_days`` counts the days that ``batter_table`` duplicates for each of a player's stints.
    """
    sorted_stints = F.sort_array(F.collect_list(F.struct("stint", "teamid")))
    traded = (
        scan_batting_stints(spark, data_dir)
        .groupBy("playerid", "yearid")
        .agg(sorted_stints.getField("teamid").alias("teams"))
        .filter(F.size(F.array_distinct("teams")) > 1)
    )
    min_mlbam_id = F.min("key_mlbam")
    fangraphs_id = F.min_by("key_fangraphs", "key_mlbam")
    id_crosswalk = (
        clean_register(spark, data_dir)
        .groupBy(F.col("key_bbref").alias("playerid"))
        .agg(min_mlbam_id.alias("batter"), fangraphs_id.alias("idfg"))
    )
    # Map both sources to playerid first to avoid joining on a mostly null key.
    leaderboard = (
        read_table(spark, data_dir, "season_batting")
        .filter(F.col("pa") >= MIN_LEADERBOARD_PA)
        .join(id_crosswalk, "idfg")
        .select("playerid", F.col("season").alias("yearid"), "team", "pa")
    )
    day_counts = (
        read_pitches(spark, data_dir)
        .groupBy("batter", F.col("game_year").alias("yearid"))
        .agg(F.count_distinct("game_date").alias("batter_days"))
        .join(id_crosswalk, "batter")
        .select("playerid", "yearid", "batter_days")
    )
    return (
        traded.join(leaderboard, ["playerid", "yearid"], "left")
        .join(day_counts, ["playerid", "yearid"], "left")
        .join(id_crosswalk, "playerid", "left")
        .select(
            "playerid",
            "yearid",
            "teams",
            F.col("batter").alias("key_mlbam"),
            F.col("team").alias("leaderboard_team"),
            F.col("pa").alias("leaderboard_pa"),
            F.zeroifnull("batter_days").alias("batter_days"),
        )
    )
