SELECT game_date, d.batter, stint, teamid, at_bats, xba
FROM {batter_day_metrics} d
JOIN {crosswalk_team} t ON t.batter = d.batter AND season = year(game_date)
