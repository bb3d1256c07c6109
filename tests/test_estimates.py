"""Tests of approximate aggregates and iterative ratings against exact results."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chalkline.definitions import render_definition
from chalkline.operators.mutual_ratings import fit_mutual_ratings
from chalkline.plans.backtest import backtest_confidence, bootstrap_interval
from chalkline.plans.estimates import (
    QUANTILE_MEASURES,
    QUANTILES,
    approx_distinct_matchups,
    approx_pitch_quantiles,
    approx_pitcher_form,
)
from chalkline.plans.ratings import opponent_adjusted_xba, team_run_ratings
from chalkline.session import local_table
from tests.comparing import query, rows
from tests.made_up import append_input_files, make_pitch

PITCHES_SUBQUERY = f"({render_definition('distinct_pitches')})"


@pytest.fixture(params=["odd rows", "whole seasons"])
def data_dir(request, odd_data, data_root):
    return odd_data if request.param == "odd rows" else f"{data_root}/sf0.1"


def test_approx_pitcher_form_is_close_to_lower_median(spark, data_dir):
    expected = query(
        data_dir,
        f"""
        SELECT d.pitcher, d.game_date, count(xba), quantile_disc(xba, 0.5)
        FROM (SELECT DISTINCT pitcher, game_date FROM pitches) d LEFT JOIN {PITCHES_SUBQUERY} h
            ON h.pitcher = d.pitcher AND h.game_date BETWEEN d.game_date - 28 AND d.game_date - 1
        GROUP BY ALL ORDER BY ALL
        """,
    )
    actual = rows(approx_pitcher_form(spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=0.004
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    sorted_values = {
        (season, pitch_type, measure): values
        for measure in QUANTILE_MEASURES
        for season, pitch_type, values in query(
            data_dir,
            f"""
            SELECT season, pitch_type, list({measure} ORDER BY {measure}) FROM {PITCHES_SUBQUERY}
            WHERE pitch_type IS NOT NULL AND {measure} IS NOT NULL GROUP BY ALL
            """,
        )
    }
    actual = {row[:3]: row[3:] for row in rows(approx_pitch_quantiles(spark, data_dir))}
    assert actual.keys() == sorted_values.keys()
    for group, (count, *estimates) in actual.items():
        assert count == len(sorted_values[group])
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count) + 1)
            assert (
                sorted_values[group][min_rank - 1]
                <= estimate
                <= sorted_values[group][max_rank - 1]
            )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    expected = query(
        data_dir,
        """
        SELECT period, count(DISTINCT batter), count(DISTINCT pitcher),
            count(DISTINCT (batter, pitcher))
        FROM (
            SELECT *, unnest([strftime(game_date, '%Y-%m'), game_year::TEXT, 'all']) AS period
            FROM pitches
        )
        GROUP BY ALL ORDER BY ALL
        """,
    )
    actual = {
        period: counts
        for period, *counts in rows(approx_distinct_matchups(spark, data_dir))
    }
    assert actual == {
        period: pytest.approx(counts, rel=0.03) for period, *counts in expected
    }


def test_confidence_interval_matches_numpy_bootstrap(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    bets_sql = render_definition("recent_scoring_bets")
    profits_by_season = dict(
        query(data_dir, f"SELECT season, list(earned) FROM ({bets_sql}) GROUP BY ALL")
    )
    actual = rows(backtest_confidence(spark, data_dir))
    assert [row[0] for row in actual] == sorted(profits_by_season)
    for season, count, mean, *interval in actual:
        profits = np.array(profits_by_season[season])
        means = (
            np.random.default_rng(season)
            .choice(profits, (20_000, len(profits)))
            .mean(axis=1)
        )
        assert (count, mean) == pytest.approx((len(profits), profits.mean()), abs=1e-9)
        assert interval == pytest.approx(
            np.quantile(means, [0.025, 0.975]), abs=0.1 * means.std()
        )


def test_bootstrap_interval_stays_in_observed_range_for_small_or_skewed_samples(spark):
    profits = {
        "one": [0.8],
        "two": [-1.0, 0.9],
        "equal": [0.1] * 3,
        "rare": [-1.0] * 99 + [500.0],
    }
    bets = [(name, profit) for name, values in profits.items() for profit in values]
    intervals_df = bootstrap_interval(
        local_table(spark, bets, "name string, profit double"), "name"
    )
    for name, _, mean, low, high in rows(intervals_df):
        assert min(profits[name]) <= low <= mean <= high <= max(profits[name])


def test_bootstrap_interval_with_one_outlier_matches_binomial_bounds(spark):
    """The outlier is absent from 37% of 100-bet resamples and appears over 3 times in under 2%."""
    bets = [("all", profit) for profit in [500.0, -5.0, *[0.0] * 98]]
    interval_df = bootstrap_interval(
        local_table(spark, bets, "name string, profit double"), "name"
    )
    assert rows(interval_df, "low", "high") == [pytest.approx((0.0, 15.0), abs=0.3)]


def test_adjusted_xba_matches_ridge_solution(spark, data_dir, hot_above, job_log):
    if "sf0.1" not in data_dir:
        hot_above(12)
    by_season = defaultdict(list)
    xba_sql = f"SELECT season, batter, pitcher, xba FROM {PITCHES_SUBQUERY} WHERE xba IS NOT NULL"
    for season, batter, pitcher, xba in query(data_dir, xba_sql):
        by_season[season].append(
            ((season, "batter", batter), (season, "pitcher", pitcher), xba)
        )

    expected = {}
    for batters, pitchers, values in (zip(*season) for season in by_season.values()):
        columns = {
            player: column for column, player in enumerate({*batters, *pitchers})
        }
        design = np.zeros((len(values), len(columns)))
        xba = np.array(values)
        for players in (batters, pitchers):
            design[np.arange(len(xba)), [columns[player] for player in players]] = 1
        ridge = design.T @ design + 50 * np.eye(len(columns))
        effects = np.linalg.solve(ridge, design.T @ (xba - xba.mean()))
        for player, column in columns.items():
            player_xba = xba[design[:, column] == 1]
            stats = len(player_xba), player_xba.mean(), xba.mean() + effects[column]
            expected[player] = pytest.approx(stats, abs=1e-9)

    assert {
        row[:3]: row[3:] for row in rows(opponent_adjusted_xba(spark, data_dir))
    } == expected
    assert "Ratings converged" in job_log.text


def test_team_ratings_satisfy_fixed_point_equations(spark, data_dir):
    ratings = {
        (row.season, row.team): row
        for row in team_run_ratings(spark, data_dir).collect()
    }
    schedules = query(
        data_dir,
        f"""
        SELECT season, team, list(opponent), sum(runs_scored), sum(runs_allowed),
            sum(sum(runs_scored)) OVER whole / sum(count(*)) OVER whole
        FROM ({render_definition("team_games")}) GROUP BY season, team
        WINDOW whole AS (PARTITION BY season)
        """,
    )
    assert len(ratings) == len(schedules)
    for season, team, opponents, scored, allowed, mean_runs in schedules:
        opponent_ratings = [ratings[season, opponent] for opponent in opponents]
        offence = (scored / mean_runs + 10) / (
            sum(row.defence for row in opponent_ratings) + 10
        )
        defence = (allowed / mean_runs + 10) / (
            sum(row.offence for row in opponent_ratings) + 10
        )
        expected = len(opponents), scored, allowed, offence, defence
        assert ratings[season, team][2:] == pytest.approx(expected, abs=1e-9)


def test_season_without_runs_has_no_ratings(spark, inbox):
    assert team_run_ratings(
        spark, append_input_files(inbox, pitches=[make_pitch(1, "2019-05-01")])
    ).isEmpty()


def test_ratings_report_non_convergence_at_iteration_limit(spark, job_log):
    pairs_df = local_table(
        spark, [(1, 1, 3.0), (1, 2, 1.0), (2, 2, 5.0)], "a int, b int, y double"
    )
    rating_expr = F.sum(F.col("y") - F.col("rating")) / (F.count("*") + 1)
    assert not fit_mutual_ratings(
        pairs_df, ["a"], ["b"], rating_expr, max_sweeps=1
    ).converged
    assert "did not converge" in job_log.text
