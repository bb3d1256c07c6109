"""Registry of the jobs that can be run by name, grouped by subject for the CLI help."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from chalkline.models import (
    contact,
    live_totals,
    pitch_types,
    selection,
    strikeouts,
    totals,
    upcoming,
)
from chalkline.plans import (
    backtest,
    batters,
    bookmakers,
    build,
    closing_lines,
    estimates,
    features,
    feed,
    fielding,
    form,
    games,
    hindsight,
    hitting,
    labels,
    leaderboards,
    matchups,
    odds,
    pitch_store,
    pitching,
    players,
    pregame,
    quotes,
    ratings,
    register,
    reports,
    rosters,
    starters,
    teams,
    update,
)
from chalkline.streaming import lineups, reactions
from chalkline.streaming import pitches as live_pitches
from chalkline.streaming import quotes as live_quotes

Job = Callable[..., DataFrame]

JOBS_BY_SUBJECT: dict[str, list[Job]] = {
    "The warehouse": [build.build_all_tables, update.update_all_tables],
    "The pitch feed": [
        feed.scan_pitches,
        feed.scan_team_game,
        reports.scan_pitcher,
        reports.scan_batter,
        feed.latest_pitches,
        feed.pitch_feed_audit,
        pitch_store.pitch_store_load,
        pitch_store.pitch_store_upsert,
    ],
    "Players and their ids": [
        register.scan_register,
        register.clean_register,
        register.register_load,
        register.register_append,
        register.register_upsert,
        players.lookup_player_ids,
        players.leaderboard_id_crosswalk,
        players.player_identity_clusters,
        rosters.scan_batting_stints,
        rosters.season_roster,
        rosters.crosswalk_team,
        rosters.player_link_audit,
        rosters.traded_players,
    ],
    "Games and teams": [
        games.game_headers,
        games.starting_pitchers,
        games.game_batters,
        games.game_results,
        teams.scan_teams,
        teams.schedule_and_record,
        teams.standings,
        teams.team_game_logs,
        teams.park_run_factors,
        ratings.team_run_ratings,
    ],
    "Batting": [
        batters.batter_day_metrics,
        batters.batter_table,
        batters.batter_game_table,
        batters.batter_days_refresh,
        leaderboards.qualified_batters,
        leaderboards.team_batter_pitches,
        hitting.batter_rate_stats,
        hitting.batter_profile,
        hitting.contact_quality,
        hitting.xba_calibration,
        hitting.run_expectancy,
        fielding.fielder_outs_saved,
        ratings.opponent_adjusted_xba,
    ],
    "Pitching": [
        leaderboards.season_pitching,
        leaderboards.season_pitching_staffs,
        pitching.pitch_outcome_counts,
        pitching.movement_value_counts,
        pitching.pitcher_event_kinds,
        pitching.pitch_splits,
        pitching.pitch_arsenal,
        pitching.expected_era,
        starters.times_through_order,
        estimates.approx_pitch_quantiles,
    ],
    "Matchups": [
        matchups.matchup_pa,
        matchups.matchup_event_counts,
        matchups.matchup_event_rates,
        matchups.matchup_pitch_counts,
        matchups.strikeout_rate,
        matchups.lineup_starter_history,
        reports.pitcher_matchup_report,
        estimates.approx_distinct_matchups,
    ],
    "Form and game features": [
        form.pitcher_lookback,
        form.batter_lookback,
        form.pitcher_form,
        form.batter_form,
        form.bullpen_form,
        form.form_lookback_sweep,
        hindsight.point_in_time_form,
        estimates.approx_pitcher_form,
        teams.team_run_form,
        starters.starter_rest,
        features.top_batters,
        features.lineup_rank,
        features.game_features,
        features.game_features_refresh,
        pregame.pregame_features,
    ],
    "Odds and back-tests": [
        odds.ingest_odds,
        odds.match_odds_to_games,
        quotes.closing_line_consensus,
        closing_lines.reconcile_closing_lines,
        quotes.live_quote_context,
        bookmakers.bookmaker_scorecard,
        bookmakers.best_closing_offers,
        bookmakers.market_suspensions,
        labels.label_totals,
        labels.team_totals_records,
        labels.line_move_outcomes,
        labels.feature_correlations,
        backtest.totals_backtest,
        backtest.backtest_confidence,
    ],
    "Models": [
        selection.select_game_features,
        totals.total_runs_model,
        totals.over_probability_model,
        live_totals.price_live_totals,
        totals.walk_forward_backtest,
        upcoming.train_pregame_model,
        upcoming.predict_upcoming_games,
        upcoming.score_upcoming_games,
        contact.hit_probability_model,
        contact.expected_slugging,
        strikeouts.matchup_strikeout_model,
        pitch_types.pitch_type_model,
    ],
    "Streams": [
        live_pitches.stream_pitch_ingest,
        live_pitches.stream_batter_days,
        live_pitches.stream_game_totals,
        live_quotes.stream_latest_odds,
        live_quotes.stream_line_moves,
        live_quotes.stream_odds_windows,
        reactions.stream_score_reactions,
        lineups.stream_lineup_form,
    ],
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs
}
