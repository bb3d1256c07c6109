SELECT DISTINCT team, game_pk, at_bat_number, pitch_number, game_date, batter, pitcher, pitch_type,
    description, events, estimated_ba_using_speedangle
FROM {qualified_batters} l
JOIN player_register ON lower(name_first) = lower(string_split(name, ' ')[1])
    AND lower(name_last) = lower(string_split(name, ' ')[2])
JOIN {distinct_pitches} p ON batter = key_mlbam AND p.season = l.season
WHERE team IS NOT NULL AND key_mlbam <> -1
