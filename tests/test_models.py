"""Model tests covering holdout accuracy, data leakage, edge cases and minimal input."""

from random import Random

import numpy as np
import pandas as pd
import pytest

from chalkline.definitions import render_definition
from chalkline.jobs import JOBS
from chalkline.models import totals
from chalkline.models.contact import expected_slugging, hit_probability_model
from chalkline.models.linear import LinearModel, fit_linear
from chalkline.models.pitch_types import pitch_type_model
from chalkline.models.selection import select_game_features
from chalkline.models.strikeouts import matchup_strikeout_model
from chalkline.models.totals import (
    over_probability_model,
    total_runs_model,
    walk_forward_backtest,
)
from chalkline.models.upcoming import (
    predict_upcoming_games,
    score_upcoming_games,
    train_pregame_model,
)
from chalkline.plans.features import feature_names
from chalkline.session import local_table
from chalkline.sources.warehouse import Warehouse
from tests.comparing import assert_same_table, connect, query, rows
from tests.made_up import append_input_files, make_pitch
from tests.odd_league import odd_league

PITCH_KEY_COLUMNS = ["game_pk", "at_bat_number", "pitch_number"]

# Key columns and prediction columns for each model with a holdout season.
PREDICTION_COLUMNS = {
    "total_runs_model": ["game_pk", "baseline", "predicted_total"],
    "over_probability_model": ["game_pk", "base_rate", "p_over"],
    "select_game_features": ["step", "feature", "r_squared"],
    "hit_probability_model": [*PITCH_KEY_COLUMNS, "base_rate", "p_hit"],
    "matchup_strikeout_model": [*PITCH_KEY_COLUMNS, "base_rate", "p_strikeout"],
    "pitch_type_model": [*PITCH_KEY_COLUMNS, "predicted_type"],
}


@pytest.fixture
def seasons(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(params=["planted", "seasons"])
def learnable(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Generate two synthetic seasons with known signals, mixed with the edge case league's rows."""
    rng, tables = Random(11), odd_league()
    pitch_profiles = {
        "FF": (95, -0.6, 1.4, 2300),
        "CU": (78, 0.8, -0.8, 2600),
        "CH": (85, -1.1, 0.6, 1800),
    }
    for game_pk in range(900):
        day = f"{2020 + game_pk % 2}-06-{1 + game_pk % 28}"
        line = rng.choice([6.5, 8.5, 10.5])
        runs = round(line + (line - 8.5) / 2 + rng.gauss(0, 1))
        odds_row = {
            "odds_id": 1000 + game_pk,
            "source_file": "a.csv",
            "game_pk": game_pk,
            "closeou": line,
        }
        tables["odds"].append(odds_row)
        for at_bat in range(1, 11):
            pitch_type, pitcher = rng.choice(list(pitch_profiles)), rng.randrange(
                500, 510
            )
            speed, pfx_x, pfx_z, spin = (
                mean * rng.gauss(1, 0.02) for mean in pitch_profiles[pitch_type]
            )
            exit_speed = rng.uniform(70, 110)
            angle = rng.uniform(-20, 50)
            contact_event = "double" if exit_speed > 90 and angle < 25 else "field_out"
            is_strikeout = rng.random() < (0.5 if pitcher % 2 else 0.05)
            values = {
                "pitcher": pitcher,
                "post_home_score": runs,
                **dict(
                    pitch_type=pitch_type,
                    p_throws="R",
                    release_speed=speed,
                    release_spin=spin,
                ),
                **dict(
                    pfx_x=pfx_x,
                    pfx_z=pfx_z,
                    launch_speed=exit_speed,
                    launch_angle=angle,
                ),
                **(
                    dict(events="strikeout")
                    if is_strikeout
                    else dict(events=contact_event, type="X")
                ),
            }
            tables["pitches"].append(make_pitch(game_pk, day, at_bat, **values))
    return append_input_files(tmp_path_factory.mktemp("planted"), **tables)


def rmse(actual, predicted) -> float:
    return float(np.sqrt(np.mean((actual - predicted) ** 2)))


def log_loss(labels, probabilities) -> float:
    assert probabilities.between(0, 1, inclusive="neither").all()
    return float(-np.log(np.where(labels, probabilities, 1 - probabilities)).mean())


@pytest.mark.parametrize("name", PREDICTION_COLUMNS)
def test_holdout_outcomes_do_not_leak_into_predictions(spark, odd_data, tmp_path, name):
    def alter_outcome(row: dict) -> dict:
        outcome = {"post_home_score": 40, "pitch_type": "KN", "events": "home_run"}
        return (
            row | outcome
            if row["game_year"] == 2021 and row["events"] is not None
            else row
        )

    tables = odd_league()
    altered_dir = append_input_files(
        tmp_path / "a", **tables | {"pitches": map(alter_outcome, tables["pitches"])}
    )
    result_df = JOBS[name](spark, odd_data)
    predictions = result_df.select(*PREDICTION_COLUMNS[name]).toArrow()
    assert predictions.num_rows and not predictions.to_pandas().isna().any(axis=None)
    assert_same_table(
        JOBS[name](spark, altered_dir).select(*PREDICTION_COLUMNS[name]).toArrow(),
        predictions,
    )

    holdout_pitches = [row for row in tables["pitches"] if row["game_year"] == 2021]
    untrained_df = JOBS[name](
        spark,
        append_input_files(tmp_path / "b", **tables | {"pitches": holdout_pitches}),
    )
    assert untrained_df.isEmpty() and untrained_df.dtypes == result_df.dtypes


def test_linear_model_recovers_known_coefficients_with_nulls(spark, warehouse):
    rng = np.random.default_rng(5)
    line, form, noise = rng.normal([[8], [0.3], [0]], [[1], [0.1], [1]], (3, 20_000))
    games = pd.DataFrame({"line": line, "form": form, "runs": line + 10 * form + noise})
    games = games.assign(
        form=games.form.where(games.index % 10 > 0), constant=1.0, absent=np.nan
    )
    train_df = spark.createDataFrame(games).replace(np.nan, None)
    store = Warehouse(spark, warehouse)
    model = fit_linear(train_df, "runs", ["form", "constant", "absent"], ["line"])
    model.save(store, "planted")
    assert LinearModel.load(store, "planted") == model
    weights = {
        column.name: weight for column, weight in zip(model.inputs, model.coefficients)
    }
    assert weights == pytest.approx({"form": 1, "line": 1}, abs=0.1)

    extremes_df = local_table(
        spark, [(None, None), (1e300, 1e300)], "line double, form double"
    )
    imputed_prediction, outlier_prediction = (
        row[0] for row in extremes_df.select(model.predict()).collect()
    )
    assert imputed_prediction == pytest.approx(games.runs.mean())
    assert outlier_prediction <= games.runs.max()


@pytest.mark.parametrize(
    ("outcome", "logistic", "expected"), [(7, False, 7), (0, True, 1 / 3)]
)
def test_linear_model_fits_single_row(spark, outcome, logistic, expected):
    game_df = local_table(
        spark, [(outcome, 0.3, None)], "y int, form double, line double"
    )
    model = fit_linear(game_df, "y", ["form"], ["line"], logistic=logistic)
    assert game_df.select(model.predict()).first()[0] == pytest.approx(expected)


def test_total_runs_model_beats_mean_baseline(spark, learnable, job_log):
    holdout = total_runs_model(spark, learnable).toPandas()
    assert rmse(holdout.total_runs, holdout.predicted_total) < rmse(
        holdout.total_runs, holdout.baseline
    )
    assert f"Test rmse on {len(holdout)} rows" in job_log.text


def test_over_probability_model_is_no_worse_than_chance(spark, seasons):
    holdout = over_probability_model(spark, seasons).where("label <> 'push'").toPandas()
    assert holdout.p_over.nunique() > 1
    assert log_loss(holdout.label == "over", holdout.p_over) < 0.70


def test_over_probability_model_detects_lines_biased_toward_mean(spark, planted):
    holdout = over_probability_model(spark, planted).where("label <> 'push'").toPandas()
    is_over = holdout.label == "over"
    assert log_loss(is_over, holdout.p_over) < 0.9 * log_loss(
        is_over, holdout.base_rate
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_feature_selection_matches_brute_force_forward_selection(
    spark, data_root, scale
):
    data_dir = f"{data_root}/{scale}"
    games = connect(data_dir).sql(render_definition("label_totals")).df()
    games = games[games.game_date.dt.year < games.game_date.dt.year.max()]
    candidates = games[feature_names()]
    centred = (candidates - candidates.mean()).fillna(0).round(12)
    target = games.total_runs - games.total_runs.mean()

    def r_squared(names: list[str]) -> float:
        weights = np.linalg.lstsq(centred[names], target, rcond=1e-9)[0]
        return 1 - ((target - centred[names] @ weights) ** 2).sum() / (target**2).sum()

    selected, expected = [], []
    for step in range(1, 6):
        scores = {
            name: r_squared([*selected, name])
            for name in centred
            if name not in selected
        }
        selected.append(
            min(name for name in scores if scores[name] >= max(scores.values()) - 1e-9)
        )
        expected.append(
            (step, selected[-1], pytest.approx(scores[selected[-1]], abs=1e-9))
        )
    assert rows(select_game_features(spark, data_dir)) == expected


def test_walk_forward_backtest_resumes_and_grades_bets(
    spark, seasons, warehouse, stopped_at, job_log
):
    with stopped_at(totals, "bet_on_season", lambda _, season: season == 2020):
        walk_forward_backtest(spark, seasons, warehouse=warehouse)
    bets = walk_forward_backtest(spark, seasons, warehouse=warehouse).toPandas()
    assert job_log.messages == [
        f"Skipping {year}, which has been graded" for year in (2018, 2019)
    ]

    games = (
        connect(seasons)
        .sql(render_definition("settled_games"))
        .df()
        .set_index("game_pk")
    )
    assert sorted(bets.game_pk) == sorted(
        games[games.season > 2017].close_ou.dropna().index
    )
    baselines = []
    for bet in bets.itertuples():
        game = games.loc[bet.game_pk]
        train_games = games[games.season < bet.season]
        baselines.append(train_games.total_runs.mean())
        side = "over" if bet.predicted_total > game.close_ou else "under"
        price = game[f"{side}_price"]
        if pd.isna(price) or abs(price) < 100:
            side, profit = None, 0
        else:
            payout = price / 100 if price > 0 else -100 / price
            profit = {side: payout, "push": 0}.get(game.label, -1)
        assert (bet.train_games, bet.bet, bet.profit) == (
            len(train_games),
            side,
            pytest.approx(profit),
        )
    assert rmse(bets.total_runs, bets.predicted_total) < rmse(
        bets.total_runs, np.array(baselines)
    )

    returns = rows(
        Warehouse(spark, warehouse).read("walk_forward_returns"), "season", "profit"
    )
    assert dict(returns) == pytest.approx(bets.groupby("season").profit.sum().to_dict())


def test_separate_training_and_scoring_match_combined_job(spark, odd_data, warehouse):
    combined_result = score_upcoming_games(
        spark, odd_data, warehouse=warehouse
    ).toArrow()
    unplayed_sql = (
        "SELECT game_pk FROM lineup_cards EXCEPT SELECT game_pk FROM pitches ORDER BY 1"
    )
    predictions = combined_result.to_pandas()
    assert sorted(predictions.game_pk) == [
        game_pk for (game_pk,) in query(odd_data, unplayed_sql)
    ]
    assert (
        predictions.predicted_total.nunique() > 1
        and predictions.predicted_total.notna().all()
    )
    assert predictions.edge.equals(
        predictions.predicted_total - predictions.market_line
    )

    train_features = connect(odd_data).sql(f"""
        SELECT f.* EXCLUDE (game_pk, game_date), close_line AS market_line
        FROM ({render_definition("pregame_features")}) f SEMI JOIN pitches USING (game_pk)
        LEFT JOIN ({render_definition("closing_line_consensus")}) USING (game_pk)
    """)
    non_constant_columns = {
        name for name, values in train_features.df().items() if values.nunique() > 1
    }
    assert (
        set(dict(rows(train_pregame_model(spark, odd_data, warehouse=warehouse))))
        == non_constant_columns
    )
    separate_result_df = predict_upcoming_games(spark, odd_data, warehouse=warehouse)
    assert_same_table(separate_result_df.toArrow(), combined_result)


def test_hit_probability_model_beats_base_rate(spark, learnable):
    holdout = hit_probability_model(spark, learnable).toPandas()
    assert log_loss(holdout.is_hit, holdout.p_hit) < 0.8 * log_loss(
        holdout.is_hit, holdout.base_rate
    )


def test_expected_slugging_is_unbiased_and_explains_batter_variance(spark, seasons):
    slugging = expected_slugging(spark, seasons).toPandas()
    weights = slugging.batted_balls
    actual = slugging.slg_on_contact
    predicted = slugging.xslg_on_contact
    league_mean = np.average(actual, weights=weights)
    assert np.average(predicted, weights=weights) == pytest.approx(
        league_mean, rel=0.02
    )
    model_sse, baseline_sse = (
        (weights * (estimate - actual) ** 2).sum()
        for estimate in (predicted, league_mean)
    )
    assert model_sse < baseline_sse / 2


def test_actual_slugging_matches_sql_on_edge_cases(spark, odd_data):
    slugging_df = expected_slugging(spark, odd_data)
    expected_sql = f"""
        SELECT season, batter, count(*) AS batted_balls,
            avg(coalesce(list_position(['single', 'double', 'triple', 'home_run'], events), 0))
                AS slg_on_contact
        FROM ({render_definition("distinct_pitches")})
        WHERE type = 'X' AND events IS NOT NULL AND launch_speed + launch_angle IS NOT NULL
        GROUP BY ALL
    """
    expected = connect(odd_data).sql(expected_sql).to_arrow_table()
    assert_same_table(slugging_df.drop("xslg_on_contact").toArrow(), expected)
    assert slugging_df.toPandas().xslg_on_contact.between(0, 4).all()


def test_strikeout_probability_depends_on_matchup(spark, learnable):
    holdout = matchup_strikeout_model(spark, learnable).toPandas()
    labels = holdout.is_strikeout
    assert log_loss(labels, holdout.p_strikeout) < log_loss(labels, holdout.base_rate)
    assert holdout.groupby(["pitcher", "batter"]).p_strikeout.nunique().max() == 1


def test_pitch_type_model_is_accurate_and_imputes_missing_types(
    spark, learnable, job_log
):
    holdout = pitch_type_model(spark, learnable).toPandas()
    labelled = holdout.dropna(subset="pitch_type")
    assert len(labelled) < len(holdout) and set(holdout.predicted_type) <= set(
        labelled.pitch_type
    )
    assert (labelled.pitch_type == labelled.predicted_type).mean() > 0.9
    assert "Test accuracy for FF" in job_log.text
