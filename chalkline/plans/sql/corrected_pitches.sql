-- The pitches after all revisions. One that only a revision supplies has no played_on.
SELECT r.*, r.estimated_ba_using_speedangle AS xba, p.game_date AS played_on, home_team, away_team,
    inning, batting_side, pitching_side, post_home_score, post_away_score
FROM {pitch_store_upsert} r LEFT JOIN {distinct_pitches} p USING (game_pk, at_bat_number, pitch_number)
