"""Team schedules, standings, game logs, recent scoring and park factors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.functions.filters import optional_match
from chalkline.functions.pitch import (
    batting_side,
    is_hit,
    is_strikeout,
    opponent_for_side,
    pitching_side,
    pitch_order_key,
    team_for_side,
)
from chalkline.operators.ordering import running_aggregate
from chalkline.operators.skew import salted_join
from chalkline.operators.summaries import count_distinct_by
from chalkline.operators.trailing import trailing_sums
from chalkline.plans.form import LOOKBACK_DAYS
from chalkline.plans.games import (
    GAME_HEADER_COLUMNS,
    unpivot_sides,
    filter_regular_season,
    build_game_results,
)
from chalkline.session import materialize
from chalkline.sources.readers import read_pitches, read_table


def _filter_team_games(
    pitches: DataFrame, season: int | None, team: str | None = None
) -> DataFrame:
    season_pitches = pitches.filter(optional_match(season, "game_year"))
    return season_pitches.filter(optional_match(team, "home_team", "away_team"))


def scan_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each team's league, division, name and park by season."""
    return read_table(spark, data_dir, "teams")


def schedule_and_record(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int | None = None,
    team: str | None = None
) -> DataFrame:
    """List each team's regular-season games with the result and the record after that game."""
    pitches = filter_regular_season(
        _filter_team_games(read_pitches(spark, data_dir), season, team)
    )
    team_games = unpivot_sides(materialize(build_game_results(pitches))).filter(
        optional_match(team, "team")
    )
    run_diff = F.col("runs_scored") - F.col("runs_allowed")
    outcomes = {"wins": run_diff > 0, "losses": run_diff < 0, "ties": run_diff == 0}
    results = team_games.withColumns(
        {name: condition.cast("long") for name, condition in outcomes.items()}
    )
    return running_aggregate(
        results, ["team", "season"], ["game_date", "game_pk"], list(outcomes)
    ).select(
        "game_pk",
        "side",
        "season",
        "team",
        "opponent",
        "game_date",
        (F.col("wins") + F.col("losses") + F.col("ties"))
        .cast("int")
        .alias("game_number"),
        "runs_scored",
        "runs_allowed",
        F.when(run_diff > 0, "W")
        .when(run_diff < 0, "L")
        .otherwise("T")
        .alias("result"),
        *outcomes,
    )


def standings(
    spark: SparkSession, data_dir: str, *, season: int | None = None
) -> DataFrame:
    """Rank each division's teams by regular-season winning percentage and compute games behind.

    Ties are excluded from the percentage. Teams with no known league or division are ranked as a
    separate group.
    """
    team_games = unpivot_sides(
        build_game_results(
            filter_regular_season(
                _filter_team_games(read_pitches(spark, data_dir), season)
            )
        )
    )
    run_diff = F.col("runs_scored") - F.col("runs_allowed")
    wins = F.count_if(run_diff > 0)
    losses = F.count_if(run_diff < 0)
    records = team_games.groupBy("season", "team").agg(
        wins.alias("wins"),
        losses.alias("losses"),
        F.count_if(run_diff == 0).alias("ties"),
        F.try_divide(wins, wins + losses).alias("win_pct"),
        (wins - losses).alias("net_wins"),
    )
    teams = scan_teams(spark, data_dir).select(
        F.col("yearid").alias("season"),
        F.col("teamid").alias("team"),
        "lgid",
        "division",
    )
    # Tied teams share a rank. A struct join key matches even when some of its fields are null.
    rank_key = F.struct("season", "lgid", "division", "win_pct")
    division_records = materialize(
        records.join(teams, ["season", "team"], "left").withColumn("level", rank_key)
    )

    # Window over distinct winning percentages to keep partitions small even for large divisions.
    division_window = Window.partitionBy("level.season", "level.lgid", "level.division")
    cumulative_teams = F.sum("teams").over(
        division_window.orderBy(F.desc_nulls_last("level.win_pct"))
    )
    ranks = (
        division_records.groupBy("level")
        .agg(F.count("*").alias("teams"), F.max("net_wins").alias("net_wins"))
        .select(
            "level",
            (cumulative_teams - F.col("teams") + 1).cast("int").alias("division_rank"),
            F.max("net_wins").over(division_window).alias("best_net_wins"),
        )
    )
    return salted_join(division_records, ranks, ["level"]).select(
        "season",
        "team",
        "lgid",
        "division",
        "wins",
        "losses",
        "ties",
        "win_pct",
        "division_rank",
        ((F.col("best_net_wins") - F.col("net_wins")) / 2).alias("games_behind"),
    )


def team_game_logs(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int | None = None,
    team: str | None = None
) -> DataFrame:
    """Return each team's batting line and pitching line for every game.

    One team's batting line is its opponent's pitching line, so both come from one aggregation.
    """
    pitches = _filter_team_games(read_pitches(spark, data_dir), season, team)
    outcomes = {
        "hits": is_hit(),
        "home_runs": F.col("events") == "home_run",
        "walks": F.col("events") == "walk",
        "strikeouts": is_strikeout(),
    }
    count_exprs = {
        "pitches": pitch_order_key(),
        "pa": F.col("at_bat_number"),
        "batters": F.col("batter"),
        "pitchers": F.col("pitcher"),
        **{
            name: F.when(condition, pitch_order_key())
            for name, condition in outcomes.items()
        },
    }
    side_totals = count_distinct_by(
        pitches,
        [*GAME_HEADER_COLUMNS, "inning_topbot"],
        count_exprs,
        F.max("post_bat_score").alias("runs"),
    )
    is_batting = F.col("kind") == "batting"
    side = F.when(is_batting, batting_side()).otherwise(pitching_side())
    logs = side_totals.withColumn(
        "kind", F.explode(F.lit(["batting", "pitching"]))
    ).select(
        "game_pk",
        side.alias("side"),
        "kind",
        "game_date",
        team_for_side(side).alias("team"),
        opponent_for_side(side).alias("opponent"),
        "pitches",
        "pa",
        F.when(is_batting, F.col("batters"))
        .otherwise(F.col("pitchers"))
        .alias("players"),
        *outcomes,
        "runs",
    )
    return logs.filter(optional_match(team, "team"))


def team_run_form(
    spark: SparkSession, data_dir: str, *, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute rest days and rolling average runs scored and allowed for both teams in each game."""
    team_games = unpivot_sides(
        materialize(build_game_results(read_pitches(spark, data_dir)))
    )
    run_columns = ["runs_scored", "runs_allowed"]
    game_stats = team_games.withColumn("games", F.lit(1))
    previous_game_date = F.lag("game_date").over(
        Window.partitionBy("team").orderBy("game_date")
    )
    rolling_stats = trailing_sums(
        game_stats, ["team"], ["games", *run_columns], lookback_days
    ).select(
        "team",
        "game_date",
        F.zeroifnull("games").alias("prior_games"),
        *[(F.col(name) / F.col("games")).alias(name) for name in run_columns],
        F.datediff("game_date", previous_game_date).alias("days_since_game"),
    )
    games = team_games.select("game_pk", "side", "team", "game_date")
    return salted_join(games, rolling_stats, ["team", "game_date"]).select(
        "game_pk", "side", *rolling_stats.columns
    )


def park_run_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's park factor: the ratio of total runs per game at home to on the road.

    The same team appears in the numerator and denominator, so its own strength cancels out.
    """
    team_games = unpivot_sides(
        build_game_results(filter_regular_season(read_pitches(spark, data_dir)))
    )
    total_runs = F.col("runs_scored") + F.col("runs_allowed")
    is_home = F.col("side") == "home"
    home_mean = F.avg(F.when(is_home, total_runs))
    road_mean = F.avg(F.when(~is_home, total_runs))
    return team_games.groupBy("season", "team").agg(
        F.count_if(is_home).alias("home_games"),
        F.count_if(~is_home).alias("road_games"),
        home_mean.alias("home_mean_total"),
        road_mean.alias("road_mean_total"),
        F.try_divide(home_mean, road_mean).alias("park_factor"),
    )
