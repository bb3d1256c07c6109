SELECT game_pk, side, batter, window_pa, pa_rank FROM {lineup_rank} WHERE is_top
