SELECT game_pk, at_bat_number, pitch_number, quote_id, post_bat_score - bat_score AS runs,
    bookmaker, total_line,
    (epoch_us(quoted_at) - epoch_us(published_at)) // 1000000 AS seconds_after
FROM {distinct_pitches} JOIN {distinct_quotes} USING (game_pk)
WHERE post_bat_score > bat_score
    AND quoted_at BETWEEN published_at AND published_at + INTERVAL 600 SECONDS
