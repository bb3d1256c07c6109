SELECT season, role, player, count(*) AS batted_balls,
    avg(launch_speed) AS mean_exit_velocity, max(launch_speed) AS max_exit_velocity,
    avg((launch_speed_angle = 6)::INT) AS barrel_rate,
    avg((launch_speed >= 95)::INT) AS hard_hit_rate,
    avg((launch_angle BETWEEN 8 AND 32)::INT) AS sweet_spot_rate
FROM {player_pitches} WHERE type = 'X' GROUP BY ALL
