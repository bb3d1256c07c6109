SELECT playerid, yearid, stint, teamid FROM batting_stints
WHERE yearid IN (SELECT year(game_date) FROM pitches)
