FROM {label_totals
    distinct_pitches=corrected_pitches game_headers=corrected_headers game_batters=corrected_batters
    starting_pitchers=corrected_starters game_results=corrected_results}
